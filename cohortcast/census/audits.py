"""Join cardinality and referential integrity audits for the census tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cohortcast.census.features import RETIRED_SUFFIX, build_city_lookup, with_job_group
from cohortcast.census.tables import CITY, COHORTS, KEY, SIDE_TABLES, Tables
from cohortcast.operators import audit
from cohortcast.operators.columns import add_prefix_key
from cohortcast.operators.joins import join_many_to_one, join_one_to_one
from cohortcast.operators.reshape import tagged_union, union_all

_PERSON_TABLES = tuple(COHORTS.values())
_JOB_TABLES = ("current_jobs", "retired_jobs")


def _select_column(
    tables: Tables, table_names: tuple[str, ...], column: str
) -> dict[str, DataFrame]:
    return {name: tables[name].select(column) for name in table_names}


def audit_join_cardinality(tables: Tables) -> DataFrame:
    """Report the observed cardinality and coverage of the 18 joins used in feature assembly."""
    by_person = audit.audit_joins(
        _select_column(tables, (*_PERSON_TABLES, *SIDE_TABLES), KEY),
        [
            (person_table, side_table)
            for person_table in _PERSON_TABLES
            for side_table in SIDE_TABLES
        ],
    )
    by_city = audit.audit_joins(
        _select_column(tables, (*_PERSON_TABLES, "city_adm", "city_pop"), CITY),
        [
            *((person_table, "city_adm") for person_table in _PERSON_TABLES),
            ("city_adm", "city_pop"),
        ],
    )
    prefixes = add_prefix_key(tables["city_adm"], CITY, "prefix").select("prefix")
    by_department = audit.audit_joins(
        {"city_adm": prefixes, "departments": tables["departments"].select("dep")},
        [("city_adm", "departments")],
    )
    by_job_code = audit.audit_joins(
        {
            **_select_column(tables, _JOB_TABLES, "job_desc"),
            "job_desc_map": tables["job_desc_map"].select("n3"),
        },
        [(job_table, "job_desc_map") for job_table in _JOB_TABLES],
    )
    return union_all([by_person, by_city, by_department, by_job_code])


def find_unmatched_codes(tables: Tables) -> DataFrame:
    """Return the city and job codes in each table that have no match in their lookup table."""

    def find_unmatched(
        table_names: tuple[str, ...], column: str, lookup: DataFrame
    ) -> DataFrame:
        codes = tagged_union(_select_column(tables, table_names, column), "table_name")
        unmatched = audit.unmatched_codes(codes, column, lookup, by=["table_name"])
        return unmatched.select(
            "table_name",
            "code",
            lit(column).alias("column_name"),
            "n_rows",
            "lost_zero",
        )

    cities = find_unmatched(_PERSON_TABLES, CITY, tables["city_adm"].select(CITY))
    return cities.unionByName(
        find_unmatched(_JOB_TABLES, "job_desc", tables["job_desc_map"].select("n3"))
    )


def cardinality_reduction_report(tables: Tables) -> DataFrame:
    """Report how rolling up city and job codes reduces their cardinality in the labeled cohort."""
    current, retired = (
        with_job_group(tables[name].select(KEY, "job_desc"), tables)
        for name in _JOB_TABLES
    )
    persons = join_one_to_one(
        tables["learn_persons"].select(KEY, CITY), current, KEY, validate=False
    )
    persons = join_one_to_one(persons, retired, KEY, RETIRED_SUFFIX, validate=False)
    cities = build_city_lookup(tables, population=False).select(CITY, "dep", "reg")
    persons = join_many_to_one(persons, cities, CITY, validate=False)
    source_by_rollup = {
        "dep": CITY,
        "reg": CITY,
        "job_desc_n2": "job_desc",
        "job_desc_n2_retired": "job_desc_retired",
    }
    return audit.cardinality_reduction(persons, source_by_rollup)
