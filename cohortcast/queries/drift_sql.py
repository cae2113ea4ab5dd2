"""DuckDB reference SQL for the cohort drift queries."""

from cohortcast.census.features import KEY_PREDICTORS
from cohortcast.queries.preprocessing_sql import PREDICTOR_CELLS

COHORT_DENSITIES = f"""{PREDICTOR_CELLS},
watched AS (SELECT * FROM numbers WHERE x IS NOT NULL AND feature IN {KEY_PREDICTORS}),
ranges AS (
    SELECT feature, cohort, count(*) AS n, if(min(x) = max(x), 0.5, 0)::DOUBLE AS margin,
        min(x) - margin AS lo, max(x) + margin AS hi
    FROM watched GROUP BY feature, cohort
),
counts AS (
    SELECT feature, cohort, least(floor(30 * (x - lo) / (hi - lo)), 29) AS bin, count(*) AS n_rows
    FROM watched JOIN ranges USING (feature, cohort) GROUP BY ALL
)
SELECT feature, cohort, bin::INT AS bin,
    lo + bin * (hi - lo) / 30 AS bin_low, lo + (bin + 1) * (hi - lo) / 30 AS bin_high,
    coalesce(counts.n_rows, 0) AS n_rows, coalesce(counts.n_rows, 0) / n / ((hi - lo) / 30) AS density
FROM (SELECT *, unnest(range(30)) AS bin FROM ranges) LEFT JOIN counts USING (feature, cohort, bin)
"""

NUMERIC_DRIFT = PREDICTOR_CELLS + " UNION ALL ".join(
    f"""
    SELECT feature, '{statistic}' AS statistic,
        count(x) FILTER (cohort = 'learn') AS n_learn, count(x) FILTER (cohort = 'scoring') AS n_scoring,
        {function}(x) FILTER (cohort = 'learn') AS learn, {function}(x) FILTER (cohort = 'scoring') AS scoring,
        learn - scoring AS difference
    FROM numbers GROUP BY feature"""
    for statistic, function in {
        "mean": "avg",
        "std": "stddev_pop",
        "median": "median",
    }.items()
)

CATEGORY_DRIFT = f"""{PREDICTOR_CELLS}
SELECT *, share_learn - share_scoring AS difference
FROM (
    SELECT feature, x AS category,
        count(*) FILTER (cohort = 'learn') AS n_learn, count(*) FILTER (cohort = 'scoring') AS n_scoring,
        n_learn / (SELECT nullif(count(*), 0) FROM learn_persons) AS share_learn,
        n_scoring / (SELECT nullif(count(*), 0) FROM scoring_persons) AS share_scoring
    FROM categories GROUP BY feature, x
)
"""

UNSEEN_CATEGORIES = f"""{PREDICTOR_CELLS}
SELECT feature, x AS category, count(*) AS n_rows
FROM categories ANTI JOIN vocabulary USING (feature, x)
WHERE cohort = 'scoring' AND x IS NOT NULL GROUP BY feature, x
"""
