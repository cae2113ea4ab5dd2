"""Labeled training data, partitioned and cached for model fitting."""

from __future__ import annotations

import math
import operator
from collections.abc import Hashable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from threading import Condition

from pyspark import RDD
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortcast.errors import DataCheckError
from cohortcast.functions.names import quoted
from cohortcast.learning.blocks import FOLD, checksum
from cohortcast.learning.coded import EncodedRows, PackedRows, sum_partials
from cohortcast.learning.encoding import FEATURES, FeatureEncoderModel, fit_encoders
from cohortcast.learning.growing import GrownTrees, fit_trees_jointly, fit_trees
from cohortcast.learning.model import FittedModel
from cohortcast.learning.problem import Problem, project_features
from cohortcast.learning.regressors import Boosting, Settings, TreeSettings
from cohortcast.learning.ridge_sums import RidgeNormalSolver, can_use_normal_equations
from cohortcast.learning.tallies import fit_packed_encoders
from cohortcast.learning.tree_files import as_mllib_model
from cohortcast.operators.checks import Check, require_checks
from cohortcast.operators.columns import drop_missing
from cohortcast.operators.sampling import SEED, fold_label
from cohortcast.session import WIDE_ROW_CONF, cached, default_settings, storage_bytes
from cohortcast.sources.scratch import get_checkpoint_dir
from cohortcast.sources.sizing import get_wide_join_conf

# Minimum row count for fitting trees on encoded rows, whose size is independent of the number of feature slots.
CODED_FROM_ROWS = 200_000
# Minimum cell count (rows x slots) for scoring boosting candidates on encoded rows, where they share Spark jobs.
ENCODED_SEARCH_MIN_CELLS = 20_000_000
# An MLlib tree fit caches one integer per row and slot, and scans them once per tree level.
_FIT_BYTES_PER_SLOT, _FIT_BYTES_PER_ROW = 4, 256
_MAX_CONCURRENT_FITS = 20
# Cache key of the encoder fitted on the full training set.
ALL_ROWS = "all"
# Partitions target the smaller row count until there are _MANY_PARTITIONS of them, then grow up to the larger one.
_FEWER_ROWS_PER_TASK = 25_000
_MORE_ROWS_PER_TASK = 100_000
_MANY_PARTITIONS = 64


def training_partitions(n_rows: int) -> int:
    """Return the partition count for a fit. It affects random sampling, so it must not depend on the cluster."""
    n_small_partitions = min(math.ceil(n_rows / _FEWER_ROWS_PER_TASK), _MANY_PARTITIONS)
    return max(n_small_partitions, math.ceil(n_rows / _MORE_ROWS_PER_TASK))


class FitCapacity:
    """Concurrency limiter for fits on ``n_rows`` rows, based on the cluster's cores and storage memory.

    Small fits run concurrently to fill the idle time between their short jobs. Large fits are queued so that they
    don't evict each other's cached data to disk. This only affects scheduling, never results.
    """

    def __init__(self, n_rows: int, n_cores: int, memory_bytes: int):
        self._n_rows = n_rows
        self._cores = n_cores
        self._memory = memory_bytes
        self._running, self._changed = 0, Condition()

    def most_at_once(self, n_slots: int) -> int:
        fit_bytes = self._n_rows * (n_slots * _FIT_BYTES_PER_SLOT + _FIT_BYTES_PER_ROW)
        return min(
            max(self._memory // fit_bytes, 1), self._cores + 1, _MAX_CONCURRENT_FITS
        )

    @contextmanager
    def turn(self, n_slots: int) -> Iterator[None]:
        """Block until there is capacity for a fit with ``n_slots`` feature slots, and reserve it until exit."""
        with self._changed:
            self._changed.wait_for(lambda: self._running < self.most_at_once(n_slots))
            self._running += 1
        try:
            yield
        finally:
            with self._changed:
                self._running -= 1
                self._changed.notify_all()


@dataclass(frozen=True)
class TrainingSet:
    """Training rows, partitioned and sorted by key only.

    MLlib's bootstrap sampling depends on partitioning and row order. Fixing both makes a fit independent of the
    file layout and the cluster, and ensures that a partition recomputed after executor loss yields the same samples.

    ``keys`` has the same partitioning and order as ``rows`` but is cheaper to scan. ``learned`` caches the encoders
    fitted on the full set and on its folds, and is shared by both categorical encodings.
    """

    rows: DataFrame
    keys: DataFrame
    n_rows: int
    problem: Problem
    seed: int
    capacity: FitCapacity
    packed: PackedRows
    learned: dict[Hashable, FeatureEncoderModel] = field(
        default_factory=dict, compare=False
    )

    @classmethod
    @contextmanager
    def of(
        cls,
        train_df: DataFrame,
        problem: Problem,
        seed: int = SEED,
        n_rows: int | None = None,
        keys: DataFrame | None = None,
    ) -> Iterator[TrainingSet]:
        """Yield a training set built from ``train_df``, cached until the context exits.

        If ``train_df`` is expensive to compute, pass its ``n_rows`` or a DataFrame with the same ``keys``.
        Large datasets are packed into blocks as they are computed. Their DataFrame cache is only materialized if a
        fit needs more than the packed blocks.
        """
        # Whole-stage codegen only pays off for joins. On wide-row scans, the code may mostly run without JIT compilation.
        scan_conf = WIDE_ROW_CONF if n_rows is None and keys is None else {}
        keys = (train_df if keys is None else keys).select(problem.key)
        spark = train_df.sparkSession
        n_rows = keys.count() if n_rows is None else n_rows
        if not n_rows:
            raise DataCheckError("There are no training rows.")
        # Long fits checkpoint their intermediate state, but only if a checkpoint directory is set.
        get_checkpoint_dir(spark)
        capacity = FitCapacity(
            n_rows, spark.sparkContext.defaultParallelism, storage_bytes(spark)
        )
        n_blocks = training_partitions(n_rows)
        is_large = n_rows >= CODED_FROM_ROWS
        rows, keys = (
            df.repartition(n_blocks, problem.key).sortWithinPartitions(problem.key)
            for df in (project_features(train_df, problem), keys)
        )
        join_conf = get_wide_join_conf(train_df, n_blocks if is_large else None)
        with default_settings(spark, join_conf | scan_conf), ExitStack() as stack:
            packed = stack.enter_context(PackedRows(rows, problem, n_rows, n_blocks))
            if is_large:
                stack.enter_context(cached(keys))
                packed.pack_if_layout_holds()
            stack.enter_context(cached(rows))
            n_labeled = (
                int(packed.lengths()[:, 1].sum())
                if is_large
                else drop_missing(rows, problem.label).count()
            )
            require_checks(
                [Check(f"training rows with a {problem.label}", n_labeled, n_rows)]
            )
            yield cls(
                rows,
                keys if is_large else rows.select(problem.key),
                n_rows,
                problem,
                seed,
                capacity,
                packed,
            )

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def encoder(self) -> FeatureEncoderModel:
        """The encoder with imputation values and categories fitted on all rows."""
        if ALL_ROWS not in self.learned:
            self.learn({ALL_ROWS: [0]})
        return self.learned[ALL_ROWS].with_one_hot(self.problem.one_hot)

    def learn(
        self, fold_groups: Mapping[Hashable, Sequence[int]], n_folds: int = 1
    ) -> None:
        """Fit one encoder per named group of folds using shared scans, and store the encoders in ``learned``."""
        has_folds = n_folds > 1
        df = self.rows.withColumn(
            FOLD, self.fold_label(n_folds) if has_folds else lit(0)
        )
        if self.n_rows < CODED_FROM_ROWS:
            self.learned.update(fit_encoders(df, self.problem, FOLD, fold_groups))
        else:
            blocks = (
                self.packed.blocks_with(self.packed_folds(n_folds))
                if has_folds
                else self.packed.blocks()
            )
            self.learned.update(
                fit_packed_encoders(self.packed, blocks, df, n_folds, fold_groups)
            )

    def fold_label(self, n_folds: int) -> Column:
        """Return an expression that assigns each row to a fold based on its key."""
        return self.packed.once(
            ("label", n_folds),
            lambda: fold_label(self.keys, self.problem.key, n_folds, self.seed),
        )

    def packed_folds(self, n_folds: int) -> RDD:
        """Return the :meth:`fold_label` values packed as an additional column for each block."""
        columns = {FOLD: self.fold_label(n_folds)}
        return self.packed.once(
            ("folds", n_folds), lambda: self.packed.pack(self.keys, columns)
        )

    def with_category_sets(self) -> TrainingSet:
        """Return a copy for trees that split on category sets instead of one-hot slots."""
        return replace(self, problem=replace(self.problem, one_hot=False))

    def uses_codes(self, settings: Settings) -> bool:
        """Return whether to fit ``settings`` on encoded rows instead of vectors. This is independent of the cluster."""
        return isinstance(settings, TreeSettings) and self.n_rows >= CODED_FROM_ROWS

    def searches_on_codes(
        self, settings: Settings, encoder: FeatureEncoderModel
    ) -> bool:
        """Return whether to cross-validate ``settings`` on encoded rows. Boosting samples the same rows either way."""
        is_wide = self.n_rows * encoder.n_slots >= ENCODED_SEARCH_MIN_CELLS
        return self.uses_codes(settings) or (is_wide and isinstance(settings, Boosting))

    def uses_sums(self, settings: Settings, encoder: FeatureEncoderModel) -> bool:
        """Return whether ``settings`` is a ridge regression to solve with the normal equations on encoded rows."""
        return self.n_rows >= CODED_FROM_ROWS and can_use_normal_equations(
            settings, encoder
        )

    def fit(self, settings: Settings) -> FittedModel:
        """Fit a model on all rows."""
        encoder, label = self.encoder, self.problem.label
        if self.uses_codes(settings):
            with EncodedRows(
                self.packed, self.n_rows, encoder, self.seed
            ) as encoded_rows:
                ensemble = self.grow(settings, encoded_rows)
            estimator = settings.effective(encoder.n_levels).estimator(label, self.seed)
            regressor = as_mllib_model(self.spark, ensemble, estimator, encoder.n_slots)
        elif self.uses_sums(settings, encoder):
            with EncodedRows(
                self.packed, self.n_rows, encoder, self.seed
            ) as encoded_rows:
                regressor = RidgeNormalSolver(encoded_rows).model(self.spark, settings)
        else:
            with cached(
                encoder.transform(self.rows).select(FEATURES, label), disk_only=True
            ) as vectors_df:
                regressor = self.fit_encoded(settings, encoder, vectors_df)
        return FittedModel(encoder, regressor, self.problem, settings, self.n_rows)

    def grow(self, settings: TreeSettings, encoded_rows: EncodedRows) -> GrownTrees:
        """Wait for cluster capacity, then fit trees on ``encoded_rows``."""
        with self.capacity.turn(n_slots=0):
            return fit_trees(encoded_rows, settings)

    def grow_together(
        self, candidates: Sequence[TreeSettings], encoded_rows: EncodedRows
    ) -> list[GrownTrees]:
        """Like :meth:`grow`, but for multiple candidates that share scans and therefore count as one fit."""
        with self.capacity.turn(n_slots=0):
            return fit_trees_jointly(encoded_rows, candidates)

    def fit_encoded(
        self, settings: Settings, encoder: FeatureEncoderModel, vectors_df: DataFrame
    ) -> Model:
        """Wait for cluster capacity, then fit a regressor on feature vectors produced by ``encoder``."""
        with self.capacity.turn(encoder.n_slots):
            return settings.fit(
                vectors_df, self.problem.label, self.seed, encoder.n_levels
            )

    def fingerprint(self) -> str:
        """Return an identifier of the data, partitioning, encoding and seed, to avoid reusing mismatched results."""
        content_hash = self.packed.once("checksum", self._checksum)
        encoding = "one-hot" if self.problem.one_hot else "sets"
        if self.n_rows >= CODED_FROM_ROWS:
            encoding += "-coded"
        return f"{self.n_rows}-rows-in-{training_partitions(self.n_rows)}-{content_hash}-{encoding}-seed-{self.seed}"

    def _checksum(self) -> str:
        if self.n_rows < CODED_FROM_ROWS:
            return _row_checksum(self.rows)
        blocks_checksum = sum_partials(self.packed.blocks().map(checksum), operator.xor)
        return f"{_row_checksum(self.keys)}{blocks_checksum:016X}"


def _row_checksum(df: DataFrame) -> str:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_args = ", ".join(f"{name}, isnull({name})" for name in map(quoted, df.columns))
    return df.selectExpr(f"hex(bit_xor(xxhash64({hash_args})))").first()[0]


def fit_model(
    train_df: DataFrame, problem: Problem, settings: Settings, seed: int = SEED
) -> FittedModel:
    """Fit imputation values, categories and a regressor using only ``train_df``."""
    with TrainingSet.of(train_df, problem, seed) as training_set:
        return training_set.fit(settings)
