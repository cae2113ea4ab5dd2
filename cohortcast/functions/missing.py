"""Normalize missing values to SQL NULL."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cohortcast.functions.names import quoted

# Strings treated as null in CSV input.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def as_number(name: str) -> Column:
    """Cast the column to double and replace NaN with null."""
    return expr(f"nanvl(CAST({quoted(name)} AS DOUBLE), NULL)")


def as_category(name: str) -> Column:
    """Cast the column to string: booleans become ``true`` or ``false`` and numeric codes become digit strings."""
    return expr(f"CAST({quoted(name)} AS STRING)")


def nullify_missing_tokens(name: str) -> Column:
    """Replace exact matches of ``MISSING_TOKENS`` in a string column with null."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return expr(f"IF({quoted(name)} IN ({tokens}), NULL, {quoted(name)})")
