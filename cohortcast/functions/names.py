"""Quoting helpers for column names from file headers, which may contain dots or spaces."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Return ``name`` as a backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column ``name``, without treating dots as nested field access."""
    return expr(quoted(name))
