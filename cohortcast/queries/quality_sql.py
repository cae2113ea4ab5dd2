"""DuckDB SQL equivalents of the source data quality checks and audits."""

from cohortcast.census.tables import COHORTS, RECORD_TABLES, SCHEMAS, SIDE_TABLES
from cohortcast.queries.assembly_sql import ALL_PERSONS, LABELED_FEATURES

KEY_REPORT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{key}' AS key_column, n_rows, n_null_keys, n_surplus, max_per_key,
        n_null_keys = 0 AND n_surplus = 0 AS ok
    FROM (
        SELECT coalesce(sum(n), 0)::BIGINT AS n_rows,
            coalesce(sum(n) FILTER ({key} IS NULL), 0)::BIGINT AS n_null_keys,
            (coalesce(sum(n), 0) - count(*))::BIGINT AS n_surplus,
            coalesce(max(n), 0) AS max_per_key
        FROM (SELECT {key}, count(*) AS n FROM {table} GROUP BY {key})
    )""" for table, (key, *_) in SCHEMAS.items())


def _is_missing_sql(table: str, column: str) -> str:
    return (
        f"(t.{column} IS NULL OR isnan(t.{column}))"
        if SCHEMAS[table][column] == "double"
        else f"t.{column} IS NULL"
    )


MISSING_CELLS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
        count(*) FILTER ({_is_missing_sql(table, column)}) AS n_missing,
        n_missing / nullif(n_rows, 0) AS share_missing, n_missing = 0 AS ok
    FROM {table} t""" for table, columns in SCHEMAS.items() for column in columns)

_JOIN_SPECS = [
    *(
        (persons, "primary_key", side_table, "primary_key")
        for persons in COHORTS.values()
        for side_table in SIDE_TABLES
    ),
    *(
        (persons, "insee_code", "city_adm", "insee_code")
        for persons in COHORTS.values()
    ),
    ("city_adm", "insee_code", "city_pop", "insee_code"),
    ("city_adm", "substr(insee_code, 1, 2)", "departments", "dep"),
    ("current_jobs", "job_desc", "job_desc_map", "n3"),
    ("retired_jobs", "job_desc", "job_desc_map", "n3"),
]

LINK_AUDIT = " UNION ALL ".join(f"""(
    WITH l AS (SELECT {left_key} AS code FROM {left}), r AS (SELECT {right_key} AS code FROM {right})
    SELECT left_table, right_table, left_rows, matched_rows, unused_rows, joined_rows,
        joined_rows = left_rows AS rows_kept, cardinality
    FROM (
        SELECT '{left}' AS left_table, '{right}' AS right_table,
            (SELECT count(*) FROM l) AS left_rows,
            (SELECT count(*) FROM l SEMI JOIN r USING (code)) AS matched_rows,
            (SELECT count(*) FROM r ANTI JOIN l USING (code)) AS unused_rows,
            (SELECT count(*) FROM l LEFT JOIN r USING (code)) AS joined_rows,
            (SELECT if(count(code) > count(DISTINCT code), 'm', '1') FROM l) || ':' ||
            (SELECT if(count(code) > count(DISTINCT code), 'm', '1') FROM r) AS cardinality
    ))""" for left, left_key, right, right_key in _JOIN_SPECS)

UNMATCHED_CODES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, t.{column} AS code, '{column}' AS column_name, count(*) AS n_rows,
        '0' || t.{column} IN (SELECT {lookup_key} FROM {lookup}) AS lost_zero
    FROM {table} t ANTI JOIN {lookup} k ON k.{lookup_key} = t.{column}
    WHERE t.{column} IS NOT NULL GROUP BY t.{column}"""
    for table, column, lookup, lookup_key in _JOIN_SPECS
    if lookup in ("city_adm", "job_desc_map")
)

MISSING_VALUE_KINDS = " UNION ALL ".join(
    f"""
    SELECT '{cohort}' AS cohort, '{table}' AS table_name, '{column}' AS column_name,
        count(*) FILTER (t.primary_key IS NULL) AS n_no_record,
        count(t.primary_key) FILTER ({_is_missing_sql(table, column)}) AS n_unknown,
        count(t.primary_key) - n_unknown AS n_known,
        n_unknown / nullif(count(t.primary_key), 0) AS share_unknown
    FROM {persons} p LEFT JOIN {table} t ON t.primary_key = p.primary_key"""
    for cohort, persons in COHORTS.items()
    for table in RECORD_TABLES
    for column in list(SCHEMAS[table])[1:]
)

_RECORDS = f"""
SELECT p.cohort, p.primary_key, p.activity_type, p.age_2020, e.emp_type, j.type_of_contract, f.retirement_age,
    j.primary_key IS NOT NULL AS has_job, f.primary_key IS NOT NULL AS has_retirement
FROM ({ALL_PERSONS}) p
LEFT JOIN emp_types e ON e.primary_key = p.primary_key
LEFT JOIN current_jobs j ON j.primary_key = p.primary_key
LEFT JOIN retired_former f ON f.primary_key = p.primary_key
"""

SOURCE_CONFLICTS = f"WITH records AS ({_RECORDS}) " + " UNION ALL ".join(
    f"SELECT cohort, primary_key, '{name}' AS conflict FROM records WHERE {predicate}"
    for name, predicate in {
        "type_without_work": "emp_type IS NOT NULL AND activity_type <> 'act.work'",
        "job_without_work": "has_job AND activity_type <> 'act.work'",
        "job_not_salaried": "has_job AND starts_with(emp_type, 'self_')",
        "permanence": "starts_with(emp_type, 'sal_') AND (emp_type = 'sal_perm') <> (type_of_contract = 'PERM')",
        "retirement_without_status": "has_retirement AND activity_type <> 'act.retired'",
        "retirement_in_future": "retirement_age > age_2020",
    }.items()
)

RESOLVED_EMPLOYMENT = f"""
WITH ruled AS (
    SELECT *, CASE
        WHEN activity_type <> 'act.work' THEN 'not working'
        WHEN starts_with(emp_type, 'self_') THEN 'self-employed'
        WHEN emp_type = 'sal_perm' THEN if(type_of_contract <> 'PERM', 'make permanent', 'none')
        WHEN starts_with(emp_type, 'sal_') AND type_of_contract = 'PERM' THEN 'not permanent'
        ELSE 'none' END AS rule
    FROM ({_RECORDS})
)
SELECT cohort, primary_key, activity_type,
    if(rule = 'not working', NULL, r.emp_type) AS emp_type,
    CASE rule WHEN 'none' THEN r.type_of_contract WHEN 'make permanent' THEN 'PERM' END AS type_of_contract,
    has_job AND rule NOT IN ('not working', 'self-employed') AS keeps_job,
    CASE rule
        WHEN 'not working' THEN has_job OR r.emp_type IS NOT NULL
        WHEN 'self-employed' THEN has_job
        ELSE rule <> 'none' END AS corrected
FROM ruled r
"""

CODE_REDUCTION = f"""
WITH codes AS (
    SELECT f.*, p.insee_code, c.job_desc, r.job_desc AS job_desc_retired
    FROM ({LABELED_FEATURES}) f
    JOIN learn_persons p USING (primary_key)
    LEFT JOIN current_jobs c USING (primary_key)
    LEFT JOIN retired_jobs r USING (primary_key)
)""" + " UNION ALL ".join(
    f"""
    SELECT '{coarse}' AS coarse_column, '{fine}' AS fine_column, count(DISTINCT {fine}) AS n_fine,
        count(DISTINCT {coarse}) AS n_coarse, count({fine}) FILTER ({coarse} IS NULL) AS n_lost
    FROM codes"""
    for coarse, fine in [
        ("dep", "insee_code"),
        ("reg", "insee_code"),
        ("job_desc_n2", "job_desc"),
        ("job_desc_n2_retired", "job_desc_retired"),
    ]
)
