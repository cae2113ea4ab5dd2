"""Detect conflicts between a person's records and resolve them by source precedence.

Precedence, from highest to lowest: person record, employment type, job record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from cohortcast.census.features import FLAGS, get_side_predictors
from cohortcast.census.tables import KEY, Tables
from cohortcast.operators.columns import add_presence_flags

WORKING, RETIRED = "act.work", "act.retired"
SALARIED_PREFIX = "sal_"
SELF_EMPLOYED_PREFIX = "self_"
PERMANENT_TYPE = "sal_perm"
PERMANENT_CONTRACT = "PERM"


def _with_employment(persons: DataFrame, tables: Tables) -> DataFrame:
    jobs = tables["current_jobs"].select(
        KEY, "type_of_contract", lit(True).alias("job_record")
    )
    return persons.join(tables["emp_types"], KEY, "left").join(jobs, KEY, "left")


def _conflict_rules() -> dict[str, Column]:
    """Return the conflict predicates by name. A predicate that evaluates to null is not a conflict."""
    activity = col("activity_type")
    emp_type = col("emp_type")
    has_job = col("job_record")
    contract_mismatch = (emp_type == PERMANENT_TYPE) != (
        col("type_of_contract") == PERMANENT_CONTRACT
    )
    return {
        "type_without_work": emp_type.isNotNull() & (activity != WORKING),
        "job_without_work": has_job & (activity != WORKING),
        "job_not_salaried": has_job & emp_type.startswith(SELF_EMPLOYED_PREFIX),
        "permanence": emp_type.startswith(SALARIED_PREFIX) & contract_mismatch,
        "retirement_without_status": col("retirement_record") & (activity != RETIRED),
        "retirement_in_future": col("retirement_age") > col("age_2020"),
    }


def find_conflicts(persons: DataFrame, tables: Tables) -> DataFrame:
    """Return one row per person and violated rule, with the rule name in the ``conflict`` column."""
    retirements = tables["retired_former"].select(
        KEY, "retirement_age", lit(True).alias("retirement_record")
    )
    records = _with_employment(persons, tables).join(retirements, KEY, "left")
    violated = array(*[when(rule, name) for name, rule in _conflict_rules().items()])
    return records.select(*persons.columns, explode(violated).alias("conflict")).filter(
        col("conflict").isNotNull()
    )


def _corrections() -> tuple[Column, Column, Column]:
    """Return expressions for whether a job record is allowed and the resolved ``emp_type`` and ``type_of_contract``."""
    emp_type = col("emp_type")
    contract = col("type_of_contract")
    not_working = (col("activity_type") != WORKING).eqNullSafe(True)
    job_allowed = ~not_working & ~emp_type.startswith(SELF_EMPLOYED_PREFIX).eqNullSafe(
        True
    )
    resolved_contract = (
        when(~job_allowed | contract.isNull(), None)
        .when(emp_type == PERMANENT_TYPE, PERMANENT_CONTRACT)
        .when(
            emp_type.startswith(SALARIED_PREFIX) & (contract == PERMANENT_CONTRACT),
            None,
        )
        .otherwise(contract)
    )
    return job_allowed, when(~not_working, emp_type), resolved_contract


def resolve_conflicts(persons: DataFrame, tables: Tables) -> DataFrame:
    """Add the resolved ``emp_type`` and ``type_of_contract`` columns and the ``keeps_job`` and ``corrected`` flags."""
    job_allowed, emp_type, contract = _corrections()
    has_job = col("job_record").isNotNull()
    values_unchanged = emp_type.eqNullSafe(col("emp_type")) & contract.eqNullSafe(
        col("type_of_contract")
    )
    return _with_employment(persons, tables).select(
        *persons.columns,
        emp_type.alias("emp_type"),
        contract.alias("type_of_contract"),
        (has_job & job_allowed).alias("keeps_job"),
        (~values_unchanged | (has_job & ~job_allowed)).alias("corrected"),
    )


def reconcile_features(features: DataFrame) -> DataFrame:
    """Resolve conflicts in assembled features, nulling out rejected job records and recomputing presence flags."""
    job_allowed, emp_type, contract = _corrections()
    job = {
        name: when(job_allowed, col(name))
        for name in get_side_predictors("current_jobs")
        if name not in FLAGS
    }
    corrected = features.withColumns(
        {**job, "emp_type": emp_type, "type_of_contract": contract}
    )
    return add_presence_flags(
        corrected, {flag: FLAGS[flag] for flag in ("has_job", "has_employee_job")}
    )
