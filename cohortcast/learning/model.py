"""Scoring and persistence for a fitted regressor and its preprocessing."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
from pyspark.ml import Model, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession

from cohortcast.errors import MissingInputError
from cohortcast.learning.encoding import FeatureEncoderModel
from cohortcast.learning.problem import Problem
from cohortcast.learning.regressors import FAMILIES, Settings, class_name, import_class
from cohortcast.learning.tree_rules import tree_expression
from cohortcast.operators.metrics import add_residuals
from cohortcast.sources import files

log = logging.getLogger(__name__)

_CARD = "model.json"
_REGRESSOR = "regressor"
_CATEGORIES = "categories"
_VECTOR, _PREDICTED = "_vector", "_predicted"
# With at least this many trees, densifying a vector once is cheaper than a sparse lookup at every split.
_LARGE_ENSEMBLE_THRESHOLD = 100


@dataclass(frozen=True)
class FittedModel:
    """A fitted feature encoder and regressor, with their training metadata."""

    encoder: FeatureEncoderModel
    regressor: Model
    problem: Problem
    settings: Settings
    n_train: int

    def as_pipeline(self) -> PipelineModel:
        """Wrap the model for tools that expect an MLlib pipeline."""
        return PipelineModel([self.encoder, self.regressor])

    def score(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add predictions as ``output_col``. Only the :attr:`used_predictors` columns are read."""
        if self._expression is not None:
            return (
                df.withColumn(_PREDICTED, self._expression)
                .drop(output_col)
                .withColumnRenamed(_PREDICTED, output_col)
            )
        encoded_df = self.encoder.encode(df, self.used_predictors, _VECTOR).drop(
            output_col
        )
        if self.settings.n_trees >= _LARGE_ENSEMBLE_THRESHOLD:
            encoded_df = encoded_df.withColumn(
                _VECTOR, array_to_vector(vector_to_array(_VECTOR))
            )
        column_params = {
            self.regressor.featuresCol: _VECTOR,
            self.regressor.predictionCol: output_col,
        }
        return self.regressor.transform(encoded_df, column_params).drop(_VECTOR)

    @cached_property
    def _expression(self) -> Column | None:
        return tree_expression(self.regressor, self.encoder)

    def errors(self, labeled_df: DataFrame) -> DataFrame:
        """Score labeled rows and add their residuals."""
        return add_residuals(self.score(labeled_df), self.problem.label)

    @cached_property
    def used_predictors(self) -> list[str]:
        """The raw predictors needed for scoring, in column order. For trees, only those used in a split."""
        blocks = self.encoder.blocks()
        importances = getattr(self.regressor, "featureImportances", None)
        slots = (
            np.arange(self.encoder.n_slots)
            if importances is None
            else np.flatnonzero(importances.toArray())
        )
        end_offsets = np.cumsum([block.n_slots for block in blocks])
        used_names = {
            blocks[index].predictor
            for index in np.unique(np.searchsorted(end_offsets, slots, "right"))
        }
        return [name for name in self.problem.predictors if name in used_names]

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite the model at ``path`` with the MLlib regressor, JSON metadata and any category lookup table.

        The metadata is cleared first and written last, so a new regressor is never loaded with a stale encoder.
        """
        metadata = {
            "family": self.settings.family,
            "settings": asdict(self.settings),
            "settings_used": json.loads(self.settings.to_json(self.encoder.n_levels)),
            "regressor": class_name(self.regressor),
            "n_train": self.n_train,
            "problem": asdict(self.problem),
            "encoder": self.encoder.to_record(),
        }
        files.write_json_record(spark, files.join(path, _CARD), {})
        self.regressor.write().overwrite().save(files.join(path, _REGRESSOR))
        self.encoder.copy_table(spark, files.join(path, _CATEGORIES))
        files.write_json_record(spark, files.join(path, _CARD), metadata)
        log.info("Saved the %s model at %s", self.settings.family, path)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return bool(files.read_json_record(spark, files.join(path, _CARD)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedModel:
        metadata = files.read_json_record(spark, files.join(path, _CARD))
        if not metadata:
            raise MissingInputError(
                f"The model {path} is absent or half written; run the build stage first."
            )
        settings = FAMILIES[metadata["family"]](**metadata["settings"])
        problem = {
            key: tuple(value) if isinstance(value, list) else value
            for key, value in metadata["problem"].items()
        }
        return cls(
            FeatureEncoderModel.from_record(
                metadata["encoder"], files.join(path, _CATEGORIES)
            ),
            import_class(metadata["regressor"], Model).load(
                files.join(path, _REGRESSOR)
            ),
            Problem(**problem),
            settings,
            metadata["n_train"],
        )
