"""Ridge regression on large tables: compute the Gram matrix in one scan and reuse it for every penalty."""

from __future__ import annotations

import json
import math
from threading import Lock

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import SparkSession

from cohortcast.learning.blocks import cross_products, linear_errors
from cohortcast.learning.coded import EncodedRows, sum_partials
from cohortcast.learning.encoding import FEATURES, FeatureEncoderModel
from cohortcast.learning.regressors import Settings, Supplied, class_name
from cohortcast.learning.ridge import Ridge
from cohortcast.session import create_single_row_df
from cohortcast.sources import files
from cohortcast.sources.scratch import new_scratch_path

# The Gram matrix for this many feature slots takes 18 MB. Wider inputs fall back to MLlib's solvers.
_MAX_SLOTS = 1_500
# One-hot features are collinear, so solving the normal equations requires a nonzero penalty.
_MIN_PENALTY = 1e-8


def can_use_normal_equations(settings: Settings, encoder: FeatureEncoderModel) -> bool:
    if not isinstance(settings, Supplied) or settings.regressor != class_name(Ridge()):
        return False
    return (
        _penalty(settings) >= _MIN_PENALTY
        and encoder.getOrDefault("one_hot")
        and encoder.n_slots <= _MAX_SLOTS
    )


class RidgeNormalSolver:
    """Solves the :class:`Ridge` normal equations for one encoded dataset. Only the first fit scans the data."""

    def __init__(self, rows: EncodedRows):
        self._rows = rows
        # Centre numeric features on their medians so large offsets don't cause precision loss in the variance.
        self._origins = np.array(list(rows.encoder.getOrDefault("medians").values()))
        self._sizes = [
            block.n_slots for block in rows.encoder.blocks()[len(self._origins) :]
        ]
        self._sums: np.ndarray | None = None
        self._lock = Lock()

    def solve(self, settings: Settings) -> tuple[float, np.ndarray]:
        """Return the intercept and the weight of each feature slot."""
        means, covariance = self._moments()
        variances = covariance.diagonal()[1:]
        weights = np.zeros(len(means) - 1)
        active = np.flatnonzero(variances > 0)
        penalised_cov = covariance[1:, 1:][np.ix_(active, active)] + np.diag(
            _penalty(settings) * variances[active]
        )
        weights[active] = np.linalg.solve(penalised_cov, covariance[0, 1:][active])
        return (
            float(
                means[0]
                - means[1:] @ weights
                - self._origins @ weights[: len(self._origins)]
            ),
            weights,
        )

    def held_out_rmse(self, settings: Settings) -> float:
        intercept, weights = self.solve(settings)
        slopes, *category_weights, _ = np.split(
            weights, np.cumsum([len(self._origins), *self._sizes])
        )
        blocks = self._rows.blocks(held_out=True).values()
        n_rows, sse = sum_partials(
            blocks.map(
                lambda block: linear_errors(block, intercept, slopes, category_weights)
            )
        )
        return math.sqrt(sse / n_rows)

    def model(self, spark: SparkSession, settings: Settings) -> LinearRegressionModel:
        """Build an MLlib model by writing the solution in MLlib's persistence format and loading it back."""
        (intercept, weights), path = self.solve(settings), new_scratch_path(
            spark, "ridge"
        )
        label_std = math.sqrt(max(self._moments()[1][0, 0], 0.0))
        params = {
            "featuresCol": FEATURES,
            "labelCol": self._rows.label,
            "regParam": _penalty(settings) * label_std,
        }
        model_info = {
            "class": "org.apache.spark.ml.regression.LinearRegressionModel",
            "sparkVersion": spark.version,
        }
        metadata = {
            **model_info,
            "uid": Ridge().uid,
            "timestamp": 0,
            "paramMap": params,
            "defaultParamMap": {},
        }
        create_single_row_df(spark, {"value string": json.dumps(metadata)}).write.text(
            files.join(path, "metadata")
        )
        values = {
            "intercept double": intercept,
            "coefficients array<double>": weights.tolist(),
            "scale double": 1.0,
        }
        model_df = create_single_row_df(spark, values).withColumn(
            "coefficients", array_to_vector("coefficients")
        )
        model_df.write.parquet(files.join(path, "data"))
        return LinearRegressionModel.load(path)

    def _moments(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean vector and covariance matrix of the label and features."""
        offsets, sizes = self._origins, self._sizes
        with self._lock:
            if self._sums is None:
                blocks = self._rows.blocks().values()
                self._sums = sum_partials(
                    blocks.map(lambda block: cross_products(block, offsets, sizes))
                )
        raw_moments = self._sums / self._sums[0, 0]
        means = raw_moments[0, 1:]
        return means, raw_moments[1:, 1:] - np.outer(means, means)


def _penalty(settings: Settings) -> float:
    return settings.values().get("penalty", Ridge().getOrDefault("penalty"))
