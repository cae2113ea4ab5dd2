"""The twelve source tables. The first column of each is its key; keys and codes are always strings."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cohortcast.errors import DataCheckError, MissingInputError
from cohortcast.functions.names import quoted
from cohortcast.operators.checks import KeyedTable, require_unique_keys
from cohortcast.operators.reshape import tagged_union
from cohortcast.session import map_concurrently
from cohortcast.sources import files

log = logging.getLogger(__name__)

KEY = "primary_key"
TARGET = "target"
CITY = "insee_code"

_PERSON_SCHEMA = {
    KEY: "string",
    CITY: "string",
    "age_2020": "bigint",
    "sex": "string",
    "family_type": "string",
    "occupation_42": "string",
    "qualification": "string",
    "activity_type": "string",
    "is_student": "boolean",
}
_JOB_SCHEMA = {
    KEY: "string",
    "job_dep": "string",
    "job_desc": "string",
    "eco_sect": "string",
    "employee_count": "string",
    "employer_type": "string",
    "job_category": "string",
    "type_of_contract": "string",
    "work_condition": "string",
    "working_hours": "double",
}
SCHEMAS: dict[str, dict[str, str]] = {
    "learn_persons": {**_PERSON_SCHEMA, TARGET: "double"},
    "scoring_persons": _PERSON_SCHEMA,
    "emp_types": {KEY: "string", "emp_type": "string"},
    "current_jobs": {**_JOB_SCHEMA, "remuneration": "double"},
    "retired_former": {
        KEY: "string",
        "retirement_age": "bigint",
        "former_occupation_42": "string",
        "former_emp_type": "string",
    },
    "retired_jobs": {**_JOB_SCHEMA, "last_dep": "string"},
    "retired_pensions": {KEY: "string", "retirement_pay": "double"},
    "sport_memberships": {KEY: "string", "club": "string"},
    "city_adm": {
        CITY: "string",
        "city_name": "string",
        "dep": "string",
        "city_type": "int",
        "latitude": "double",
        "longitude": "double",
    },
    "city_pop": {CITY: "string", "community_size": "bigint"},
    "departments": {
        "dep": "string",
        "reg": "string",
        "dep_name": "string",
        "reg_name": "string",
    },
    "job_desc_map": {"n3": "string", "n2": "string", "n1": "string"},
}

COHORTS = {"learn": "learn_persons", "scoring": "scoring_persons"}
RECORD_TABLES = (
    "emp_types",
    "current_jobs",
    "retired_former",
    "retired_jobs",
    "retired_pensions",
)
SIDE_TABLES = (*RECORD_TABLES, "sport_memberships")
GEOGRAPHY_TABLES = ("city_adm", "city_pop", "departments")
LOOKUP_TABLES = (*GEOGRAPHY_TABLES, "job_desc_map")
# Tables whose keys must be unique to avoid fan-out when joined to a cohort.
UNIQUE_TABLES = (*RECORD_TABLES, *LOOKUP_TABLES)

# Columns required in addition to each table's key. All other columns are optional.
_REQUIRED_COLUMNS = {
    "learn_persons": (TARGET,),
    "sport_memberships": ("club",),
    "job_desc_map": ("n2",),
}

Tables = Mapping[str, DataFrame]


class SchemaDiff(NamedTuple):
    """The new and missing columns of a source table, relative to its declared schema."""

    new: list[str]
    absent: list[str]


def ddl(name: str) -> str:
    """Return the declared schema of a source table as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[name].items()
    )


def table_path(folder: str, name: str) -> str:
    return files.join(folder, f"{name}.parquet")


def require_columns(name: str, columns: Iterable[str]) -> SchemaDiff:
    """Validate a source table's columns and return the diff against its declared schema.

    Raise ``DataCheckError`` if a required column is missing or the target appears outside the labeled cohort.
    """
    actual = {column.lower(): column for column in columns}
    missing = [column for column in SCHEMAS[name] if column not in actual]
    missing_required = [
        column
        for column in (next(iter(SCHEMAS[name])), *_REQUIRED_COLUMNS.get(name, ()))
        if column in missing
    ]
    if missing_required:
        raise DataCheckError(
            f"{name} lacks the column(s) {', '.join(missing_required)}"
        )
    if TARGET in actual and TARGET not in SCHEMAS[name]:
        raise DataCheckError(
            f"{name} has a {TARGET} column, which only the labeled cohort may have"
        )
    return SchemaDiff(
        [
            column
            for normalized, column in actual.items()
            if normalized not in SCHEMAS[name]
        ],
        missing,
    )


class SourceTables(Tables):
    """A lazily loaded mapping of source tables, backed by a folder of ``NAME.parquet`` files or directories.

    Each table is read with its declared schema, so columns missing from the files are null. After
    :meth:`inspect`, it also includes any new columns, and ``changes`` holds its schema diff.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._opened: dict[str, DataFrame] = {}
        self.changes: dict[str, SchemaDiff] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._spark.read.schema(ddl(name)).parquet(
                self._existing_path(name)
            )
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def inspect(self, names: Iterable[str] = SCHEMAS) -> SourceTables:
        """Validate the columns in the Parquet files, log any schema drift and add new columns to the read schema."""

        def inspect_table(name: str) -> None:
            path = self._existing_path(name)
            file_dtypes = dict(self._spark.read.parquet(path).dtypes)
            new_columns, missing_columns = self.changes[name] = require_columns(
                name, file_dtypes
            )
            if new_columns or missing_columns:
                log.warning(
                    "%s has the new columns %s and lacks %s",
                    name,
                    new_columns,
                    missing_columns,
                )
            schema = ", ".join(
                [
                    ddl(name),
                    *(
                        f"{quoted(column)} {file_dtypes[column]}"
                        for column in new_columns
                    ),
                ]
            )
            self._opened[name] = self._spark.read.schema(schema).parquet(path)

        map_concurrently(self._spark, inspect_table, names)
        return self

    def is_present(self, name: str) -> bool:
        # A failed write leaves a folder with no data, which Spark would read as an empty table given a schema.
        path = table_path(self._folder, name)
        return (
            files.exists(self._spark, path) and files.total_bytes(self._spark, path) > 0
        )

    def _existing_path(self, name: str) -> str:
        path = table_path(self._folder, name)
        if not self.is_present(name):
            raise MissingInputError(
                f"The source table {name} is absent: expected {path}."
            )
        return path


def get_schema_diff(tables: Tables, name: str) -> SchemaDiff:
    """Return a table's schema diff, or an empty diff if the table has not been inspected."""
    schema_diffs = tables.changes if isinstance(tables, SourceTables) else {}
    return schema_diffs.get(name, SchemaDiff([], []))


def get_keyed_tables(tables: Tables, names: Iterable[str]) -> dict[str, KeyedTable]:
    return {name: KeyedTable(tables[name], next(iter(SCHEMAS[name]))) for name in names}


def require_keys(tables: Tables, names: Iterable[str]) -> dict[str, int]:
    """Validate that keys are unique in the named tables and non-null in the cohorts; return the row counts."""
    return require_unique_keys(
        get_keyed_tables(tables, names), not_null=COHORTS.values()
    )


def union_cohorts(tables: Tables) -> DataFrame:
    """Union the cohorts, tagged with a ``cohort`` column, so that side tables are joined only once."""
    return tagged_union(
        {cohort: tables[name] for cohort, name in COHORTS.items()}, "cohort"
    )
