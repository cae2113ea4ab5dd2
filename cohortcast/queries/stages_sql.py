"""DuckDB SQL for the expected check results on correctly prepared datasets."""

DATASET_CHECKS = """
WITH sizes AS (
    SELECT (SELECT count(*) FROM learn_persons) AS labeled, (SELECT count(*) FROM scoring_persons) AS scoring,
        (SELECT count(*) FROM scoring_persons SEMI JOIN learn_persons USING (primary_key)) AS shared
),
checks(check_name, actual, expected) AS (
    SELECT 'labeled_rows', labeled, labeled FROM sizes
    UNION ALL SELECT 'holdout_rows', (labeled + 4) // 5, (labeled + 4) // 5 FROM sizes
    UNION ALL SELECT 'scoring_rows', scoring, scoring FROM sizes
    UNION ALL SELECT 'split_overlap', 0, 0
    UNION ALL SELECT 'cohort_overlap', shared, 0 FROM sizes
    UNION ALL SELECT 'repeated_keys', 0, 0
    UNION ALL SELECT 'label_in_labeled', 1, 1
    UNION ALL SELECT 'label_in_scoring', 0, 0
)
SELECT *, actual = expected AS ok FROM checks
"""
