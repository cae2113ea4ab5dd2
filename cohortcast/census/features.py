"""Person-level feature assembly, shared by both cohorts in batch and streaming jobs.

The declared schemas yield 43 predictors. Schema drift in a delivery may remove some and add others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cohortcast.census.tables import (
    CITY,
    GEOGRAPHY_TABLES,
    KEY,
    RECORD_TABLES,
    SCHEMAS,
    SIDE_TABLES,
    TARGET,
    Tables,
    get_schema_diff,
)
from cohortcast.functions.names import named, quoted
from cohortcast.learning.problem import Problem
from cohortcast.operators.assembly import assemble_features
from cohortcast.operators.checks import KeyedTable
from cohortcast.operators.columns import (
    count_by_key,
    nan_to_null,
    add_prefix_key,
    add_presence_flags,
)
from cohortcast.operators.joins import (
    flatten_dimension,
    join_one_to_one,
    rollup_code,
    suffix_collisions,
)
from cohortcast.operators.reshape import union_all
from cohortcast.sources.sizing import hint_hash_join_if_fits

RETIRED_SUFFIX = "_retired"
PERSON_PREDICTORS = (
    "age_2020",
    "sex",
    "family_type",
    "occupation_42",
    "qualification",
    "activity_type",
    "is_student",
)
CITY_PREDICTORS = ("dep", "reg", "city_type", "community_size")
_JOB_PREDICTORS = (
    "job_dep",
    "eco_sect",
    "employee_count",
    "employer_type",
    "job_category",
    "type_of_contract",
    "work_condition",
    "working_hours",
)
_SIDE_PREDICTORS = {
    "emp_types": ("emp_type",),
    "current_jobs": (*_JOB_PREDICTORS, "remuneration"),
    "retired_former": ("retirement_age", "former_occupation_42", "former_emp_type"),
    "retired_jobs": (*(name + RETIRED_SUFFIX for name in _JOB_PREDICTORS), "last_dep"),
    "retired_pensions": ("retirement_pay",),
    "sport_memberships": ("n_sport_clubs",),
}
_JOB_GROUPS = {
    "current_jobs": "job_desc_n2",
    "retired_jobs": "job_desc_n2" + RETIRED_SUFFIX,
}

# Maps each presence flag to the column it is derived from.
FLAGS = {
    "has_job": "emp_type",
    "has_employee_job": "eco_sect",
    "is_retired": "retirement_age",
    "has_retired_employee_job": "eco_sect_retired",
    "has_pension": "retirement_pay",
    "has_sport_membership": "n_sport_clubs",
}
COUNTS = ("n_sport_clubs",)

PREDICTORS = (
    *PERSON_PREDICTORS,
    *(name for names in _SIDE_PREDICTORS.values() for name in names),
    *CITY_PREDICTORS,
    *_JOB_GROUPS.values(),
    *FLAGS,
)
_TYPES = {
    **{
        name: data_type
        for schema in SCHEMAS.values()
        for name, data_type in schema.items()
    },
    **dict.fromkeys(FLAGS, "int"),
    "n_sport_clubs": "bigint",
    "job_desc_n2": "string",
}
_CATEGORY_CODES = ("city_type",)
PROBLEM = Problem.from_types(
    [
        (name, _TYPES.get(name) or _TYPES[name.removesuffix(RETIRED_SUFFIX)])
        for name in PREDICTORS
    ],
    KEY,
    TARGET,
    _CATEGORY_CODES,
)
# Predictors monitored for distribution drift.
KEY_PREDICTORS = (
    "age_2020",
    "working_hours",
    "remuneration",
    "community_size",
    "n_sport_clubs",
)

# For cohorts up to this size, broadcast the person keys to filter the side tables before the shuffle.
SMALL_COHORT_THRESHOLD = 100_000

# Tables whose new columns become predictors, and column names reserved for internal use by the jobs.
_EXTENSIBLE_TABLES = ("learn_persons", *RECORD_TABLES, *GEOGRAPHY_TABLES)
_RESERVED_COLUMNS = (
    "cohort",
    "dataset",
    "batch",
    "dep_from_code",
    "prediction",
    "error",
    "abs_error",
    "position",
)


def infer_problem(features: DataFrame) -> Problem:
    """Infer the regression problem from a feature table. Every column except the key and target is a predictor."""
    return Problem.from_types(features.dtypes, KEY, TARGET, _CATEGORY_CODES)


def collision_suffix(table: str) -> str:
    """Return the suffix used to resolve name collisions for new columns in ``table``."""
    return RETIRED_SUFFIX if table == "retired_jobs" else f"_{table}"


def new_predictors(tables: Tables) -> dict[str, dict[str, str]]:
    """Map each table's new columns to unique predictor names."""
    used_names = {*_TYPES, *PREDICTORS, *_RESERVED_COLUMNS}
    renames = {table: {} for table in _EXTENSIBLE_TABLES}
    for table in _EXTENSIBLE_TABLES:
        for column in get_schema_diff(tables, table).new:
            name = column
            while name.lower() in used_names:
                name += collision_suffix(table)
            used_names.add(name.lower())
            renames[table][column] = name
    return renames


def available_predictors(tables: Tables) -> list[str]:
    """Return the declared predictors whose source columns are present, followed by any new predictors."""
    missing = set()
    for table in _EXTENSIBLE_TABLES:
        for column in get_schema_diff(tables, table).absent:
            suffix = (
                RETIRED_SUFFIX
                if table == "retired_jobs" and column in SCHEMAS["current_jobs"]
                else ""
            )
            missing.update(
                {CITY: CITY_PREDICTORS, "job_desc": [_JOB_GROUPS.get(table)]}.get(
                    column, [column + suffix]
                )
            )
    declared = [
        name
        for name in PREDICTORS
        if name not in missing and FLAGS.get(name) not in missing
    ]
    return [
        *declared,
        *(
            name
            for renames in new_predictors(tables).values()
            for name in renames.values()
        ),
    ]


def build_city_lookup(tables: Tables, population: bool = True) -> DataFrame:
    """Build the city dimension: one row per city with its department, region and, optionally, population.

    The department and region are looked up by city code prefix.
    """
    cities, populations, departments = (
        _with_predictor_names(tables, name) for name in GEOGRAPHY_TABLES
    )
    base = KeyedTable(add_prefix_key(cities, CITY, "dep_from_code"), CITY)
    parent = ("dep_from_code", KeyedTable(departments, "dep"))
    return flatten_dimension(
        base, [populations] if population else [], [parent], validate=False
    )


def with_job_group(jobs: DataFrame, tables: Tables) -> DataFrame:
    """Add ``job_desc_n2`` by rolling up the detailed job code to its group."""
    return rollup_code(
        jobs,
        "job_desc",
        tables["job_desc_map"],
        "n3",
        "n2",
        "job_desc_n2",
        validate=False,
    )


def count_club_memberships(memberships: DataFrame) -> DataFrame:
    """Count the memberships with a non-null club for each member."""
    return count_by_key(memberships, KEY, "club", "n_sport_clubs")


def get_side_predictors(side_table: str) -> list[str]:
    """Return the declared predictors derived from a side table, including its presence flag."""
    value_columns = {*_SIDE_PREDICTORS[side_table], _JOB_GROUPS.get(side_table)} - {
        None
    }
    return [
        name
        for name in PREDICTORS
        if name in value_columns or FLAGS.get(name) in value_columns
    ]


def build_person_features(
    persons: DataFrame,
    tables: Tables,
    predictors: Sequence[str] = PREDICTORS,
    n_persons: int | None = None,
    sides: DataFrame | None = None,
) -> DataFrame:
    """Replace each person's raw attributes with ``predictors``; other columns of ``persons`` pass through.

    Only the tables needed for the requested predictors are read. Their join keys are assumed to be unique, which
    jobs validate with ``require_keys``. Pass ``n_persons`` if the row count of ``persons`` is known, so that
    the side tables can be filtered during the scan for small cohorts. Pass a saved result of
    :func:`join_side_tables` as ``sides`` to use it instead of the individual side tables.
    """
    requested = set(predictors)
    is_small_cohort = n_persons is not None and n_persons <= SMALL_COHORT_THRESHOLD
    filter_keys = broadcast(persons.select(KEY)) if is_small_cohort else None
    side_dfs = (
        _prepare_side_tables(tables, predictors, filter_keys)
        if sides is None
        else {"the side tables": sides}
    )
    renames = new_predictors(tables)
    city_columns = [
        *CITY_PREDICTORS,
        *(name for table in GEOGRAPHY_TABLES for name in renames[table].values()),
    ]
    features = assemble_features(
        persons.withColumnsRenamed(renames["learn_persons"]),
        KEY,
        side_dfs,
        dimensions=(
            {CITY: build_city_lookup(tables).select(CITY, *map(named, city_columns))}
            if requested.intersection(city_columns)
            else {}
        ),
        flags={
            flag: source_column
            for flag, source_column in FLAGS.items()
            if flag in requested
        },
        counts=[name for name in COUNTS if name in requested],
        validate=False,
    )
    passthrough = [
        name
        for name in persons.columns
        if name not in (CITY, *PERSON_PREDICTORS, *renames["learn_persons"])
    ]
    return features.selectExpr(*map(quoted, [*passthrough, *predictors]))


def join_side_tables(tables: Tables, predictors: Sequence[str]) -> DataFrame | None:
    """Join the side tables needed for ``predictors``, with one row per person found in any of them.

    Return None if no side tables are needed.
    """
    side_dfs = _prepare_side_tables(tables, predictors, None).values()
    if not side_dfs:
        return None
    joined = union_all(side_df.select(KEY) for side_df in side_dfs).distinct()
    for side_df in side_dfs:
        joined = join_one_to_one(joined, side_df, KEY, validate=False)
    required_columns = {KEY, *predictors, *map(FLAGS.get, predictors)}
    return joined.selectExpr(
        *[quoted(name) for name in joined.columns if name in required_columns]
    )


def build_labeled_features(
    tables: Tables, predictors: Sequence[str] = PREDICTORS
) -> DataFrame:
    """Build the feature table (key, target and predictors) for the labeled cohort."""
    return build_person_features(tables["learn_persons"], tables, predictors)


def get_source_table_names(side_table: str) -> list[str]:
    """Return the names of the tables that :func:`build_side_features` reads."""
    return [side_table, "job_desc_map"] if side_table in _JOB_GROUPS else [side_table]


def build_side_features(tables: Tables, side_table: str) -> DataFrame:
    """Return the key and predictors (:func:`get_side_predictors` plus any new ones) for each person in a side table."""
    predictors = _get_all_side_predictors(tables, side_table)
    flags = {
        flag: source_column
        for flag, source_column in FLAGS.items()
        if flag in predictors
    }
    flagged = add_presence_flags(
        nan_to_null(_prepare_side_table(tables, side_table, None)), flags
    )
    return flagged.selectExpr(KEY, *map(quoted, predictors))


def _get_all_side_predictors(tables: Tables, side_table: str) -> list[str]:
    return [
        *get_side_predictors(side_table),
        *new_predictors(tables).get(side_table, {}).values(),
    ]


def _with_predictor_names(tables: Tables, name: str) -> DataFrame:
    renames = new_predictors(tables).get(name)
    return tables[name].withColumnsRenamed(renames) if renames else tables[name]


def _prepare_side_tables(
    tables: Tables, predictors: Sequence[str], filter_keys: DataFrame | None
) -> dict[str, DataFrame]:
    required = [
        name
        for name in SIDE_TABLES
        if set(predictors).intersection(_get_all_side_predictors(tables, name))
    ]
    return {name: _prepare_side_table(tables, name, filter_keys) for name in required}


def _prepare_side_table(
    tables: Tables, name: str, filter_keys: DataFrame | None
) -> DataFrame:
    """Return a side table with at most one row per person and columns renamed to their predictor names."""
    side_df = _with_predictor_names(tables, name)
    side_df = (
        side_df if filter_keys is None else side_df.join(filter_keys, KEY, "left_semi")
    )
    if name == "sport_memberships":
        return (
            hint_hash_join_if_fits(count_club_memberships(side_df))
            if filter_keys is None
            else count_club_memberships(side_df)
        )
    if name in _JOB_GROUPS:
        # Rolling up before the join keeps free-text job descriptions out of the shuffle.
        side_df = with_job_group(side_df, tables).drop("job_desc")
    if name == "retired_jobs":
        return suffix_collisions(
            side_df, [*SCHEMAS["current_jobs"], "job_desc_n2"], KEY, RETIRED_SUFFIX
        )
    return side_df
