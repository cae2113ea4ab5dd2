"""Helpers for literals that are too large to build element by element."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal, sent to the JVM as a single JSON string and constant-folded by the optimizer."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
