"""DuckDB SQL equivalents of the profiling and preprocessing queries."""

from cohortcast.census.features import PREDICTORS, PROBLEM
from cohortcast.queries.assembly_sql import COHORT_FEATURES

_ROLE_VALUES_SQL = ", ".join(
    f"('{name}', '{'numeric' if name in PROBLEM.numeric else 'categorical'}', {position}, {PREDICTORS.index(name)})"
    for position, name in enumerate((*PROBLEM.numeric, *PROBLEM.categorical))
)


def _unpivot_sql(columns: tuple[str, ...], data_type: str) -> str:
    return " UNION ALL ".join(
        f"SELECT cohort, primary_key, '{name}' AS feature, {name}::{data_type} AS x FROM features"
        for name in columns
    )


# Shared CTEs: both cohorts' predictors in long format, plus the labeled cohort's imputation values and vocabulary.
PREDICTOR_CELLS = f"""
WITH features AS MATERIALIZED ({COHORT_FEATURES}),
roles(feature, role, position, column_no) AS (VALUES {_ROLE_VALUES_SQL}),
numbers AS ({_unpivot_sql(PROBLEM.numeric, "DOUBLE")}),
categories AS ({_unpivot_sql(PROBLEM.categorical, "VARCHAR")}),
medians AS (SELECT feature, median(x) AS fill FROM numbers WHERE cohort = 'learn' GROUP BY feature),
vocabulary AS (
    SELECT feature, x, count(*) AS n FROM categories WHERE cohort = 'learn' AND x IS NOT NULL GROUP BY feature, x
),
modes AS (SELECT feature, first(x ORDER BY n DESC, x) AS fill FROM vocabulary GROUP BY feature),
profile AS (
    SELECT feature, count(*) - count(x) AS n_missing, count(DISTINCT x) AS n_distinct
    FROM numbers WHERE cohort = 'learn' GROUP BY feature
    UNION ALL
    SELECT feature, count(*) - count(x), count(DISTINCT x) FROM categories WHERE cohort = 'learn' GROUP BY feature
)"""

FEATURE_ROLES = f"""{PREDICTOR_CELLS}
SELECT feature, role, position, n_missing, n_distinct FROM roles JOIN profile USING (feature)
"""

PROJECTED_FEATURES = f"""
SELECT primary_key, target,
    {", ".join(f"{name}::DOUBLE AS {name}" for name in PROBLEM.numeric)},
    {", ".join(f"{name}::VARCHAR AS {name}" for name in PROBLEM.categorical)}
FROM ({COHORT_FEATURES}) WHERE cohort = 'learn'
"""

TOP_VARIANCE_FEATURES = f"""{PREDICTOR_CELLS}
SELECT row_number() OVER (ORDER BY var_samp(x) DESC NULLS LAST, column_no)::INT AS position,
    feature, count(x) AS n_values, var_samp(x) AS variance
FROM numbers JOIN (SELECT feature, column_no FROM roles) USING (feature)
WHERE cohort = 'learn' GROUP BY feature, column_no QUALIFY position <= 5
"""

LOW_CARDINALITY_FEATURES = f"""{PREDICTOR_CELLS}
SELECT row_number() OVER (ORDER BY column_no)::INT AS position, feature, n_distinct
FROM profile JOIN (SELECT feature, column_no FROM roles WHERE role = 'categorical') USING (feature)
WHERE n_distinct BETWEEN 2 AND 50 QUALIFY position <= 5
"""

FILL_VALUES = f"""{PREDICTOR_CELLS}
SELECT feature, role, n_missing, medians.fill AS fill_number, modes.fill AS fill_text
FROM roles JOIN profile USING (feature) LEFT JOIN medians USING (feature) LEFT JOIN modes USING (feature)
"""


def _impute_sql(columns: list[str], data_type: str, fill_cte: str) -> str:
    exprs = [
        f"coalesce({c}::{data_type}, (SELECT fill FROM {fill_cte} WHERE feature = '{c}')) AS {c}"
        for c in columns
    ]
    return f"{PREDICTOR_CELLS} SELECT primary_key, {', '.join(exprs)} FROM features WHERE cohort = 'scoring'"


FILLED_NUMBERS = _impute_sql(list(PROBLEM.numeric), "DOUBLE", "medians")

FILLED_CATEGORIES = _impute_sql(PROBLEM.categorical_in_column_order, "VARCHAR", "modes")

ONE_HOT_VOCABULARY = f"""{PREDICTOR_CELLS}
SELECT feature, category, (13 + row_number() OVER (ORDER BY position, category))::INT AS slot, n_rows
FROM (
    SELECT feature, coalesce(x, fill) AS category, count(*) AS n_rows
    FROM categories JOIN modes USING (feature) WHERE cohort = 'learn' GROUP BY ALL
) JOIN roles USING (feature)
"""

DESIGN_MATRIX = f"""{PREDICTOR_CELLS},
slots AS (
    SELECT feature, x, (row_number() OVER (ORDER BY position, x) - 1)::INT AS slot
    FROM (SELECT feature, x FROM vocabulary UNION ALL SELECT feature, NULL FROM medians WHERE fill IS NOT NULL)
    JOIN roles USING (feature)
),
entries AS (
    SELECT primary_key, slot, coalesce(n.x, fill) AS entry
    FROM numbers n JOIN medians USING (feature) JOIN slots USING (feature) WHERE cohort = 'scoring'
    UNION ALL
    SELECT primary_key, slot, 1
    FROM (
        SELECT primary_key, feature, coalesce(x, fill) AS x
        FROM categories JOIN modes USING (feature) WHERE cohort = 'scoring'
    ) JOIN slots USING (feature, x)
)
SELECT primary_key, (SELECT count(*) FROM slots)::INT AS n_slots,
    coalesce(list(slot ORDER BY slot) FILTER (entry <> 0), []) AS slots,
    coalesce(list(entry ORDER BY slot) FILTER (entry <> 0), []) AS entries
FROM entries GROUP BY primary_key
"""
