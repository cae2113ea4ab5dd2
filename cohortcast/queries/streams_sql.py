"""DuckDB SQL equivalents of the streaming monitors' final output tables."""

from cohortcast.census.features import KEY_PREDICTORS
from cohortcast.census.tables import SCHEMAS
from cohortcast.queries.preprocessing_sql import PREDICTOR_CELLS

COUNTS_IN_LABELED_BINS = f"""{PREDICTOR_CELLS},
watched AS (SELECT * FROM numbers WHERE x IS NOT NULL AND feature IN {KEY_PREDICTORS}),
ranges AS (
    SELECT feature, if(min(x) = max(x), 0.5, 0)::DOUBLE AS margin, min(x) - margin AS lo, max(x) + margin AS hi
    FROM watched WHERE cohort = 'learn' GROUP BY feature
),
binned AS (
    SELECT feature, cohort,
        CASE WHEN x < lo THEN -1 WHEN x > hi THEN 30 ELSE least(floor(30 * (x - lo) / (hi - lo)), 29) END AS bin
    FROM watched JOIN ranges USING (feature)
)
SELECT feature, bin::INT AS bin,
    count(*) FILTER (cohort = 'learn') AS n_learn, count(*) FILTER (cohort = 'scoring') AS n_scoring
FROM (SELECT feature, unnest(range(-1, 31)) AS bin FROM ranges) LEFT JOIN binned USING (feature, bin)
GROUP BY ALL
"""

INTAKE_CHECKS = f"""
WITH found(check_name, n_found) AS (
    SELECT 'null_keys', count(*) - count(primary_key) FROM scoring_persons
    UNION ALL
    SELECT 'repeated_keys', count(primary_key) - count(DISTINCT primary_key) FROM scoring_persons
    UNION ALL
    SELECT 'labeled_keys', count(*) FROM scoring_persons SEMI JOIN learn_persons USING (primary_key)
    UNION ALL
    SELECT 'unknown_cities', count(insee_code) FROM scoring_persons ANTI JOIN city_adm USING (insee_code)
    UNION ALL
    SELECT 'missing_cells', {" + ".join(f"count(*) - count({name})" for name in SCHEMAS["scoring_persons"])}
    FROM scoring_persons
)
SELECT check_name, (SELECT count(*) FROM scoring_persons) AS n_rows, n_found, n_found = 0 AS ok FROM found
"""
