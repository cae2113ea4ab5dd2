"""Half-open spans within documents, stored as ``array<struct<start, stop>>`` columns."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortcast.llm.arrays import list_array, merge_intervals

SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"
_POSITION_BITS = 32


class Spans(NamedTuple):
    """The spans of a batch of rows; ``rows`` holds each span's row index."""

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array) -> Spans:
        """Read an Arrow column of span lists, treating nulls as empty lists."""
        rows = np.repeat(
            np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy()
        )
        flat = column.flatten()
        return cls(
            rows,
            *(
                flat.field(name).to_numpy().astype(np.int64)
                for name in ("start", "stop")
            ),
        )

    def union(self, *others: Spans) -> Spans:
        """Merge these spans and ``others`` into maximal intervals, sorted by row and start."""
        rows, starts, stops = map(np.concatenate, zip(self, *others))
        starts, stops = merge_intervals(
            rows << _POSITION_BITS | starts, rows << _POSITION_BITS | stops
        )
        position_mask = (1 << _POSITION_BITS) - 1
        return Spans(
            starts >> _POSITION_BITS, starts & position_mask, stops & position_mask
        )

    def to_arrow(self, n_rows: int) -> pa.Array:
        """Convert to an Arrow column of span lists. The spans must be sorted by row."""
        flat = pa.StructArray.from_arrays([self.starts, self.stops], ["start", "stop"])
        return list_array(flat, np.searchsorted(self.rows, np.arange(n_rows + 1)))
