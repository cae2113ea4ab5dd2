"""Synthetic regression data with one strong numeric, one weak categorical and two uninformative predictors."""

from cohortcast.learning.problem import Problem

SIGNAL_PROBLEM = Problem(
    "key",
    "y",
    ("noise", "kind", "strong", "constant"),
    ("noise", "strong", "constant"),
    ("kind",),
)


def make_signal_rows(spark, start, end):
    return spark.range(start, end).selectExpr(
        "id AS key",
        "CASE id % 11 WHEN 0 THEN NULL WHEN 1 THEN double('NaN') ELSE cos(id * 13) END AS noise",
        "IF(id % 17 = 0, NULL, array('a', 'b', 'c')[pmod(hash(id), 3)]) AS kind",
        "sin(id) * 5 AS strong",
        "1 AS constant",
        "strong + IF(kind = 'b', 3, 0) + cos(id * 101) / 4 AS y",
    )
