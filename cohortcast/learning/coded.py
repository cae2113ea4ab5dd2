"""Training rows encoded as one small integer per predictor: a bin index or a category index.

A code gives a tree the same information as the predictor's vector slots, in a byte or two regardless of slot count.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from itertools import islice
from threading import RLock
from typing import Any, NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    rand,
    spark_partition_id,
)

from cohortcast.functions.names import named
from cohortcast.learning.blocks import (
    PACKED_SCHEMA,
    bundle_predictors,
    category_codes,
    encode_column,
    filled_numbers,
    get_fold_ids,
    number_codes,
    pack,
    unpack,
    whole_blocks,
)
from cohortcast.learning.encoding import FeatureEncoderModel
from cohortcast.learning.problem import Problem
from cohortcast.session import (
    UNLIMITED_ARROW_BYTES_CONF,
    default_settings,
    task_settings,
)

# Task startup costs more than aggregating a few small blocks, so these are the approximate minimums per task.
_BLOCKS_PER_TASK, _ROWS_PER_TASK = 5, 250_000
# Maximum number of partial aggregates merged in one task or on the driver.
_FAN_IN = 32
_MIN_THRESHOLD_SAMPLE_ROWS = 10_000
# Maximum number of boosting subsample sets cached for later folds and parameter grids.
_MAX_CACHED_SAMPLES = 4
# Spark skips a repartition if a join already partitioned the rows the same way. Unless the rows are cached,
# AQE may then coalesce or split their partitions.
_FIXED_PARTITIONING_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionNum": str(2**31 - 1),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.adaptive.localShuffleReader.enabled": "false",
}


class PackedRows(ExitStack):
    """Training rows in ``n_blocks`` fixed partitions, packed on first use and then shared by all folds and fits."""

    def __init__(self, df: DataFrame, problem: Problem, n_rows: int, n_blocks: int):
        super().__init__()
        self.rows = df
        self.problem = problem
        self.n_blocks = n_blocks
        self.n_tasks = math.ceil(
            min(n_blocks / _BLOCKS_PER_TASK, n_rows / _ROWS_PER_TASK)
        )
        names = (problem.label, *problem.numeric, *problem.categorical)
        self.fields = {name: f"_column{index}" for index, name in enumerate(names)}
        self._made: dict[Hashable, Any] = {}
        self._draws = lru_cache(_MAX_CACHED_SAMPLES)(self._draw)
        self._lock = RLock()

    def once(self, key: Hashable, factory: Callable[[], Any]) -> Any:
        """Return the value cached under ``key``, calling ``factory`` to compute it on first access."""
        with self._lock:
            if key not in self._made:
                self._made[key] = factory()
            return self._made[key]

    def blocks(self) -> RDD:
        """Return the packed label and raw predictors, keyed by partition ID and aliased as in ``fields``."""

        def pack_all() -> RDD:
            columns = {field: named(name) for name, field in self.fields.items()}
            return self.enter_context(kept(self.pack(self.rows, columns)))

        return self.once("blocks", pack_all)

    def pack_if_layout_holds(self) -> None:
        """Pack uncached rows, unless the session overrides a setting that could change their partitioning."""
        spark = self.rows.sparkSession
        with default_settings(spark, _FIXED_PARTITIONING_CONF):
            if any(
                spark.conf.get(name) != value
                for name, value in _FIXED_PARTITIONING_CONF.items()
            ):
                return
            self.blocks()
        # Spark still drops empty partitions, which shifts the IDs of later ones.
        if len(self.lengths()) != self.n_blocks:
            self.blocks().unpersist()
            self._made.clear()

    def blocks_with(self, *others: RDD) -> RDD:
        """Union :meth:`blocks` with other :meth:`pack` results, co-locating each block's pieces in one partition."""
        return reduce(RDD.union, others, self.blocks()).partitionBy(self.n_tasks)

    def lengths(self) -> np.ndarray:
        """Return the row count and non-null label count of each block."""
        label_field = self.fields[self.problem.label]

        def count_rows(block: tuple[int, bytes]) -> tuple[int, int]:
            labels = unpack(block[1])[label_field].dictionary_decode()
            return len(labels), len(labels) - labels.null_count

        return self.once(
            "lengths",
            lambda: np.array(self.blocks().map(count_rows).collect(), int).reshape(
                -1, 2
            ),
        )

    def sampled(self, fraction: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Return MLlib's threshold sample as block IDs and positions among each block's training rows."""

        def sample() -> tuple[np.ndarray, np.ndarray]:
            positions = _threshold_sample(self._places(), fraction, seed).toArrow()
            return np.divmod(positions.column(0).to_numpy(), self._longest())

        return self.once(("sample", fraction, seed), sample)

    def draws(self, draws: Sequence[tuple[float, int]], seed: int) -> RDD:
        """Return a subsample mask over training row positions for each (rate, boosting round), keyed by partition ID."""
        with self._lock:
            return self._draws(tuple(draws), seed)

    def _draw(self, draws: Sequence[tuple[float, int]], seed: int) -> RDD:
        masks = [rand(seed + round_index + 1) < rate for rate, round_index in draws]
        return self.pack(self._places(), dict(zip(_sample_column_names(draws), masks)))

    def _places(self) -> DataFrame:
        """Return one row per position in each block. Samples depend on position, not value, so folds can share them."""
        return self.rows.sparkSession.range(
            0, self.n_blocks * self._longest(), 1, self.n_blocks
        ).toDF("place")

    def _longest(self) -> int:
        return int(self.lengths()[:, 0].max())

    def pack(self, df: DataFrame, columns: Mapping[str, Column]) -> RDD:
        """Pack ``columns`` by partition ID. ``df`` must match the training rows' partitioning and order.

        All results are co-partitioned, so their union co-locates the pieces of a block without a shuffle.
        """
        selected_df = df.select(
            spark_partition_id(),
            *(column.alias(name) for name, column in columns.items()),
        )
        packed_df = selected_df.mapInArrow(pack, PACKED_SCHEMA).repartitionById(
            self.n_tasks, col("block")
        )
        with task_settings(df.sparkSession, UNLIMITED_ARROW_BYTES_CONF):
            return packed_df.rdd.map(tuple).partitionBy(self.n_tasks)


@dataclass(frozen=True)
class BinningScheme:
    """The codes of an encoder's predictors, in slot order. Numeric predictors, binned at ``thresholds``, come first."""

    encoder: FeatureEncoderModel
    thresholds: list[np.ndarray]

    @property
    def one_hot(self) -> bool:
        return self.encoder.getOrDefault("one_hot")

    def sizes(self) -> list[int]:
        """Return the number of codes per predictor. A categorical predictor's last code is for unseen categories."""
        categorical = self.encoder.blocks()[len(self.thresholds) :]
        n_known = [
            block.n_slots if self.one_hot else block.n_levels for block in categorical
        ]
        return [size + 1 for size in (*map(len, self.thresholds), *n_known)]


class HeldOutFold(NamedTuple):
    """The ``fold`` to hold out, with the packed fold assignments of all rows in ``folds``."""

    folds: RDD
    fold: int


class EncodedRows(ExitStack):
    """The ``n_rows`` training rows and any ``held_out`` rows, encoded lazily. Caches are released on exit."""

    def __init__(
        self,
        packed: PackedRows,
        n_rows: int,
        encoder: FeatureEncoderModel,
        seed: int,
        held_out: HeldOutFold | None = None,
    ):
        super().__init__()
        self.encoder = encoder
        self.label = packed.problem.label
        self.seed = seed
        self._packed, self._n_rows = packed, n_rows
        self._fold = held_out.fold if held_out else -1
        self._marks = [held_out.folds] if held_out else []
        self._codings: dict[int, BinningScheme] = {}
        self._blocks: dict[bool, RDD] = {}
        self._marked: RDD | None = None
        self._lock = RLock()

    def coding(self, max_bins: int) -> BinningScheme:
        """Return the binning an MLlib tree with this seed would use, from quantiles of the same bounded sample."""
        with self._lock:
            if max_bins not in self._codings:
                self._codings[max_bins] = BinningScheme(
                    self.encoder, self._fit_thresholds(min(max_bins, self._n_rows))
                )
            return self._codings[max_bins]

    def blocks(self, held_out: bool = False) -> RDD:
        """Return the labels, imputed numeric values and category codes, in that order, keyed by partition ID."""
        with self._lock:
            if held_out not in self._blocks:
                self._blocks[held_out] = self.enter_context(
                    kept(self._coded(None, held_out, ()))
                )
            return self._blocks[held_out]

    def bundles(
        self,
        max_bins: int,
        held_out: bool = False,
        draws: Sequence[tuple[float, int]] = (),
    ) -> RDD:
        """Merge each task's blocks into one record: (block ID, row count) pairs, labels, bundles and subsample masks.

        Each (rate, boosting round) in ``draws`` produces a mask that selects the same rows as MLlib's boosting.
        """
        n_predictors = len(self.encoder.blocks())

        def merge_blocks(
            blocks: Iterable[tuple[int, list[np.ndarray]]],
        ) -> Iterator[tuple]:
            if blocks_by_id := dict(blocks):
                block_lengths = [
                    (block_id, len(arrays[0]))
                    for block_id, arrays in blocks_by_id.items()
                ]
                columns = map(np.concatenate, zip(*blocks_by_id.values()))
                yield block_lengths, next(columns), bundle_predictors(
                    islice(columns, n_predictors)
                ), list(columns)

        return self._coded(max_bins, held_out, draws).mapPartitions(merge_blocks)

    def _coded(
        self, max_bins: int | None, held_out: bool, draws: Sequence[tuple[float, int]]
    ) -> RDD:
        """Return labels, codes and subsample masks by partition ID. Numeric binning is skipped if ``max_bins`` is None."""
        pieces = (
            self._pieces().union(self._packed.draws(draws, self.seed))
            if draws
            else self._pieces()
        )
        block_encoder = _make_block_encoder(
            self._coders(max_bins), self._fold, held_out, _sample_column_names(draws)
        )
        return pieces.partitionBy(self._packed.n_tasks).mapPartitions(block_encoder)

    def _pieces(self) -> RDD:
        with self._lock:
            if self._marked is None:
                self._marked = self._packed.blocks_with(
                    *self._marks, *self._stored_places()
                )
            return self._marked

    def _fit_thresholds(self, n_bins: int) -> list[np.ndarray]:
        medians = {
            self._packed.fields[name]: median
            for name, median in self.encoder.getOrDefault("medians").items()
        }
        if not medians:
            return []
        fraction = min(max(n_bins**2, _MIN_THRESHOLD_SAMPLE_ROWS) / self._n_rows, 1.0)
        (block_ids, positions), fold = (
            self._packed.sampled(fraction, self.seed),
            self._fold,
        )

        def select_sampled_values(
            pieces: Iterable[tuple[int, bytes]],
        ) -> Iterator[list[np.ndarray]]:
            for block_id, columns in whole_blocks(pieces):
                train_rows = np.flatnonzero(
                    get_fold_ids(columns, next(iter(medians))) != fold
                )
                rows = train_rows.take(
                    positions[(block_ids == block_id) & (positions < len(train_rows))]
                )
                sampled_columns = (
                    columns[field].take(rows).dictionary_decode() for field in medians
                )
                yield list(map(filled_numbers, medians.values(), sampled_columns))

        sample = np.concatenate(
            self._pieces().mapPartitions(select_sampled_values).collect(), axis=1
        )
        return [
            _thresholds(values, fraction * self._n_rows, n_bins) for values in sample
        ]

    def _stored_places(self) -> list[RDD]:
        """Pack the category indices of any predictors that use the lookup table, as the shared blocks lack them."""
        table_predictors = [
            name
            for name, known in self.encoder.getOrDefault("categories").items()
            if isinstance(known, int)
        ]
        if not table_predictors:
            return []
        position_columns = {
            "_block": spark_partition_id(),
            "_row": monotonically_increasing_id(),
        }
        df = self._packed.rows.withColumns(position_columns)
        columns = {}
        for name in table_predictors:
            index_col = f"{self._packed.fields[name]}_place"
            df, columns[index_col] = self.encoder.with_place(df, name, index_col), col(
                index_col
            )
        # Restore the original partitioning and order, since a join may have shuffled the rows.
        df = df.repartitionById(
            self._packed.n_blocks, col("_block")
        ).sortWithinPartitions("_row")
        return [self._packed.pack(df, columns)]

    def _coders(self, max_bins: int | None) -> dict[str, Callable]:
        fields = self._packed.fields
        modes = self.encoder.getOrDefault("modes")
        encoders = {fields[self.label]: np.asarray}
        for index, (name, median) in enumerate(
            self.encoder.getOrDefault("medians").items()
        ):
            if max_bins is None:
                encoders[fields[name]] = partial(filled_numbers, median)
            else:
                encoders[fields[name]] = partial(
                    number_codes, self.coding(max_bins).thresholds[index], median
                )
        for name, known in self.encoder.getOrDefault("categories").items():
            if isinstance(known, int):
                encoders[f"{fields[name]}_place"] = partial(filled_numbers, known)
            else:
                encoders[fields[name]] = partial(category_codes, known, modes[name])
        return encoders


def sum_partials(partials: RDD, combine: Callable = operator.add) -> Any:
    """Sum arrays of the same shape with a tree reduce, or merge other bounded-size ``partials`` using ``combine``."""
    return partials.treeReduce(
        combine, max(math.ceil(math.log(partials.getNumPartitions(), _FAN_IN)), 1)
    )


@contextmanager
def kept(blocks: RDD) -> Iterator[RDD]:
    """Persist ``blocks`` in memory or on disk until the context exits. Lost partitions are recomputed."""
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks.unpersist()


def _sample_column_names(draws: Sequence[tuple[float, int]]) -> list[str]:
    return [f"_draw{index}" for index in range(len(draws))]


def _make_block_encoder(
    encoders: Mapping[str, Callable],
    fold: int,
    held_out: bool,
    mask_cols: Sequence[str],
) -> Callable:
    def encode_blocks(
        pieces: Iterable[tuple[int, bytes]],
    ) -> Iterator[tuple[int, list[np.ndarray]]]:
        for block_id, columns in whole_blocks(pieces):
            rows = np.flatnonzero(
                (get_fold_ids(columns, next(iter(encoders))) == fold) == held_out
            )
            if len(rows):
                arrays = [
                    encode_column(columns[field], encoder, rows)
                    for field, encoder in encoders.items()
                ]
                yield block_id, arrays + [
                    encode_column(columns[name])[: len(rows)] for name in mask_cols
                ]

    return encode_blocks


def _threshold_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the same rows as MLlib. ``DataFrame.sample`` would select different rows and shift the thresholds."""
    if fraction == 1:
        return df
    spark = df.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sample = df._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sample, df._jdf.schema()), spark
    )


def _thresholds(sample: np.ndarray, expected_size: float, n_bins: int) -> np.ndarray:
    """Return midpoints that split a sample into equal-frequency bins.

    The number of zeros is inferred as ``expected_size`` minus the number of nonzero values.
    """
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    n_zeros = expected_size - counts.sum()
    if n_zeros > 100 * np.finfo(float).eps * counts.sum():
        zero_index = np.searchsorted(values, 0.0)
        values = np.insert(values, zero_index, 0.0)
        counts = np.insert(counts.astype(float), zero_index, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    target = stride = expected_size / n_bins
    thresholds = []
    cumulative_counts = np.cumsum(counts).tolist()
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target) < abs(next_count - target):
            thresholds.append(midpoint)
            target += stride
    return np.array(thresholds)
