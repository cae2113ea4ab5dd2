"""A small census dataset of edge cases. All person records and malformed strings are synthetic."""

import csv
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq

from cohortcast.census.tables import SCHEMAS

ARROW_TYPES = {
    "string": "string",
    "bigint": "int64",
    "int": "int32",
    "double": "float64",
    "boolean": "bool",
}

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "NA",
    "null",
    "007",
    "3414d",
    "7E012",
    "1=a",
    "#hash",
    "it's",
    "back\\slash\\",
    'say "hi", twice',
    "two\nlines",
    "carriage\r\nreturn",
    "${x}",
    "é",
    "é",
    "～",
    "\U0001f600",
]
CITIES = ["01001", "01002", "2A004", "7E012", "99001", "5", ""]
CHOICES = {
    "insee_code": [*CITIES, *["01001"] * 6, None, "1001", "01001 ", "2a004", "01999"],
    "age_2020": [None, 15, 30, 30, 45, 60, 75, 105],
    "sex": ["F", "M", None],
    "activity_type": [
        "act.work",
        "act.work",
        "act.retired",
        "act.study",
        "ACT.WORK",
        None,
    ],
    "is_student": [True, False, None],
    "emp_type": ["sal_perm", "sal_fixed", "self_own", "salXperm", "selfish", "", None],
    "type_of_contract": ["PERM", "PERM", "FIX", "perm", "", None],
    "job_desc": ["3414d", "0012a", "012a", "3414D", "", 'free "text", é\n' * 100, None],
    "job_category": ["only"],
    "former_emp_type": [None],
    "working_hours": [None, math.nan, 0.0, -0.0, 35.5, 1820.0, 1820.0, 1e7],
    "remuneration": [None, math.nan, 20_000.0],
    "retirement_age": [None, 55, 62, 80],
    "retirement_pay": [None, math.nan],
}

# Hyperparameters scaled down for this small dataset.
TINY_MODELS = {
    "forest": {"n_trees": 2, "max_depth": 2},
    "boosting": {"n_trees": 2, "max_depth": 1, "min_split": 10},
}


def make_edge_case_census(n_persons=120):
    """Return synthetic rows keyed by table name.

    Includes skewed and malformed codes, constant and all-null predictors, orphan keys,
    and persons present in both cohorts.
    """
    rng = random.Random(7)
    keys = [f"{i:05d}" for i in range(2 * n_persons)]
    keys[:4] = ["1", "01", "01 ", 'é,"x"']

    def make_rows(table, person_keys):
        def sample_value(column):
            return (
                round(rng.uniform(0, 5), 3)
                if column == "target"
                else rng.choice(CHOICES.get(column, EDGE_CASE_STRINGS))
            )

        return [
            (key, *map(sample_value, list(SCHEMAS[table])[1:])) for key in person_keys
        ]

    census = {
        "learn_persons": make_rows("learn_persons", keys[: n_persons + 1]),
        "scoring_persons": make_rows(
            "scoring_persons", [*keys[:4], *keys[n_persons + 1 : -5]]
        ),
        "sport_memberships": make_rows(
            "sport_memberships", [*rng.choices(keys, k=60), *[keys[5]] * 30, None, None]
        ),
        "city_adm": [
            (
                code,
                rng.choice(EDGE_CASE_STRINGS),
                dep,
                city_type,
                rng.choice([None, math.nan, -41.5]),
                2.25,
            )
            for code, dep, city_type in zip(
                CITIES,
                ["01", "02", "2A", None, "99", "5", "01"],
                [1, 10, 2, None, 2, 1, 6],
            )
        ],
        "city_pop": [
            ("01001", 90_000),
            ("01002", 0),
            ("2A004", None),
            ("5", 3_000),
            ("01999", 12),
        ],
        "departments": [
            ("01", "84", "First", "East"),
            ("2A", "09", "Isle, S", "Isle"),
            ("5", "84", "Short", "East"),
        ],
        "job_desc_map": [
            ("3414d", "group_3", "family_1"),
            ("0012a", "group_0", "family_1"),
        ],
    }
    census["scoring_persons"].append(
        ("newcomer", "01001", 140, "X", "new", "new", "new", "act.new", None)
    )
    census["scoring_persons"].append(("blank", *[None] * 8))
    census["sport_memberships"] += [
        (keys[6], None),
        (None, None),
        *census["sport_memberships"][:3],
    ]
    for table in (
        "emp_types",
        "current_jobs",
        "retired_former",
        "retired_jobs",
        "retired_pensions",
    ):
        census[table] = make_rows(table, rng.sample(keys, n_persons))
    census["retired_pensions"].append(("newcomer", 900.0))
    return census


def write_table(path, name, rows):
    schema = pa.schema(
        [
            (column, ARROW_TYPES[data_type])
            for column, data_type in SCHEMAS[name].items()
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_census(folder, census):
    for name, rows in census.items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


def write_csv_file(path, header, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([header, *rows])


def write_delivery(folder, census):
    for name, rows in census.items():
        write_csv_file(folder / f"{name}.csv", SCHEMAS[name], rows)
    return str(folder)
