"""Hyperparameters for each model family and their mapping to MLlib estimators."""

from __future__ import annotations

import json
import logging
import math
import pkgutil
from abc import ABC, abstractmethod
from collections.abc import Hashable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, fields, replace
from typing import Any, ClassVar

from pyspark.ml import Estimator, Model
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt

from cohortcast.errors import CohortcastError
from cohortcast.learning.encoding import FEATURES

log = logging.getLogger(__name__)

# MLlib's maximum supported tree depth, used when the requested depth is unbounded.
MAX_TREE_DEPTH = 30
# Beyond this depth, caching each row's node ID is cheaper than sending the trees to every task.
_SHALLOW_TREE_DEPTH = 10


class Settings(ABC):
    """A hashable regressor configuration, used for hyperparameter search and stored with saved models."""

    family: ClassVar[str]
    n_trees: int

    @abstractmethod
    def estimator(self, label: str, seed: int) -> Estimator:
        """Build an estimator that predicts ``label`` from the ``features`` vector."""

    @abstractmethod
    def values(self) -> dict[str, Any]:
        """Return the requested hyperparameters by name."""

    @abstractmethod
    def changed(self, overrides: Mapping[str, Any]) -> Settings:
        """Return a copy with ``overrides`` applied. Unknown setting names raise an error."""

    def effective(self, n_levels: int = 0) -> Settings:
        """Return the settings actually used in training, given at most ``n_levels`` levels per categorical slot."""
        return self

    def fit_key(self) -> Hashable:
        """Return a key shared by settings that can be evaluated exactly by fitting the one with the most trees."""
        return self.effective()

    def fit(self, df: DataFrame, label: str, seed: int, n_levels: int = 0) -> Model:
        return self.effective(n_levels).estimator(label, seed).fit(df)

    def rmse_of(
        self, model: Model, df: DataFrame, label: str, candidates: Sequence[Settings]
    ) -> list[float]:
        """Return the RMSE on the encoded ``df`` for each of the ``candidates`` that share the fitted ``model``."""
        rmse = sqrt(avg(F.pow(col("prediction") - col(label), 2)))
        return [model.transform(df).agg(rmse).first()[0]] * len(candidates)

    def to_json(self, n_levels: int = 0) -> str:
        """Serialise the :meth:`effective` values, listing any requested values that differ under ``requested``."""
        effective = self.effective(n_levels).values()
        requested = {
            name: value
            for name, value in self.values().items()
            if value != effective[name]
        }
        return json.dumps(
            effective | ({"requested": requested} if requested else {}), sort_keys=True
        )


@dataclass(frozen=True, kw_only=True)
class TreeSettings(Settings):
    """Common tree hyperparameters. ``max_depth=None`` is unbounded; ``max_bins`` caps thresholds per numeric feature.

    MLlib supports a minimum leaf size but no minimum node size for splitting. ``min_split`` is therefore enforced
    as a minimum leaf size of half its value, so that no smaller node is ever split. MLlib also limits depth to 30
    and requires a bin for every level of a categorical slot.
    """

    max_depth: int | None = None
    min_split: int = 2
    min_leaf: int = 1
    max_bins: int = 128

    def values(self) -> dict[str, Any]:
        return asdict(self)

    def changed(self, overrides: Mapping[str, Any]) -> TreeSettings:
        validate_setting_names(
            overrides, [field.name for field in fields(self)], type(self).__name__
        )
        return replace(self, **overrides)

    def effective(self, n_levels: int = 0) -> TreeSettings:
        min_leaf = max(self.min_leaf, math.ceil(self.min_split / 2))
        depth = MAX_TREE_DEPTH if self.max_depth is None else self.max_depth
        return replace(
            self,
            max_depth=depth,
            min_leaf=min_leaf,
            min_split=2 * min_leaf,
            max_bins=max(self.max_bins, n_levels),
        )

    def fit(self, df: DataFrame, label: str, seed: int, n_levels: int = 0) -> Model:
        model = super().fit(df, label, seed, n_levels)
        if self.max_depth is None:
            self.warn_if_stopped(
                tree.depth for tree in getattr(model, "trees", [model])
            )
        return model

    def warn_if_stopped(self, depths: Iterable[int]) -> None:
        if self.max_depth is None and MAX_TREE_DEPTH in depths:
            log.warning(
                "%s: a tree that was to be unbounded stopped at depth %d",
                self.family,
                MAX_TREE_DEPTH,
            )

    def _tree_parameters(self, label: str, seed: int) -> dict[str, Any]:
        effective = self.effective()
        return {
            "featuresCol": FEATURES,
            "labelCol": label,
            "seed": seed,
            "maxDepth": effective.max_depth,
            "maxBins": effective.max_bins,
            "minInstancesPerNode": effective.min_leaf,
            "cacheNodeIds": effective.max_depth > _SHALLOW_TREE_DEPTH,
        }


@dataclass(frozen=True, kw_only=True)
class Tree(TreeSettings):
    """A single decision tree with squared-error loss, used as the baseline for the ensembles."""

    family = "decision_tree"
    n_trees = 1

    max_depth: int | None = 5

    def estimator(self, label: str, seed: int) -> Estimator:
        return DecisionTreeRegressor(**self._tree_parameters(label, seed))


@dataclass(frozen=True, kw_only=True)
class Forest(TreeSettings):
    """A random forest that averages trees trained on bootstrap samples, considering all features at each split."""

    family = "random_forest"

    n_trees: int = 2_500
    min_split: int = 7

    def estimator(self, label: str, seed: int) -> Estimator:
        return RandomForestRegressor(
            numTrees=self.n_trees,
            featureSubsetStrategy="all",
            bootstrap=True,
            **self._tree_parameters(label, seed),
        )


@dataclass(frozen=True, kw_only=True)
class Boosting(TreeSettings):
    """Gradient boosting with squared-error loss, training each tree on a ``subsample`` fraction of the rows.

    MLlib starts from a full-weight first tree rather than the mean; later trees are scaled by the learning rate.
    """

    family = "gradient_boosting"

    n_trees: int = 2_000
    learning_rate: float = 0.04
    max_depth: int | None = 8
    min_split: int = 100
    subsample: float = 0.8

    def estimator(self, label: str, seed: int) -> Estimator:
        return GBTRegressor(
            maxIter=self.n_trees,
            # MLlib fits each tree to twice the residual, so halve the step size to get the requested learning rate.
            stepSize=self.learning_rate / 2,
            subsamplingRate=self.subsample,
            **self._tree_parameters(label, seed),
        )

    def fit_key(self) -> Hashable:
        """Return a key that ignores ``n_trees``, since a shorter boosting run is an exact prefix of a longer one."""
        return replace(self.effective(), n_trees=0)

    def rmse_of(
        self, model: Model, df: DataFrame, label: str, candidates: Sequence[Settings]
    ) -> list[float]:
        rmse_curve = self.rmse_by_round(model, df)
        return [rmse_curve[settings.n_trees - 1] for settings in candidates]

    @staticmethod
    def rmse_by_round(model: Model, df: DataFrame) -> list[float]:
        return list(map(math.sqrt, model.evaluateEachIteration(df, "squared")))


@dataclass(frozen=True)
class Supplied(Settings):
    """Any ``pyspark.ml`` regressor, specified by its fully qualified class name and JSON-encoded parameters."""

    family = "supplied"
    n_trees = 0

    regressor: str
    parameters: str = "{}"

    @classmethod
    def of(cls, estimator: Estimator) -> Supplied:
        """Create settings from the class and explicitly set parameters of ``estimator``."""
        params = {
            param.name: estimator.getOrDefault(param)
            for param in estimator.params
            if estimator.isSet(param)
        }
        return cls(class_name(estimator)).changed(params)

    def values(self) -> dict[str, Any]:
        return json.loads(self.parameters)

    def changed(self, overrides: Mapping[str, Any]) -> Supplied:
        validate_setting_names(
            overrides,
            [param.name for param in import_class(self.regressor, Estimator)().params],
            self.regressor,
        )
        return replace(
            self, parameters=json.dumps({**self.values(), **overrides}, sort_keys=True)
        )

    def estimator(self, label: str, seed: int) -> Estimator:
        estimator = import_class(self.regressor, Estimator)()
        column_params = {
            "featuresCol": FEATURES,
            "labelCol": label,
            "predictionCol": "prediction",
        }
        for name, value in {"seed": seed, **self.values(), **column_params}.items():
            if name != "seed" or estimator.hasParam(name):
                estimator.set(estimator.getParam(name), value)
        return estimator


def class_name(instance: object) -> str:
    return f"{type(instance).__module__}.{type(instance).__qualname__}"


def import_class(name: str, base: type) -> type:
    """Import a class by its fully qualified name and check that it is a subclass of ``base``."""
    try:
        resolved = pkgutil.resolve_name(name)
    except (ImportError, AttributeError, ValueError) as error:
        raise CohortcastError(f"The class {name} can't be imported: {error}") from error
    if not (isinstance(resolved, type) and issubclass(resolved, base)):
        raise CohortcastError(f"{name} is no {base.__name__} of pyspark.ml.")
    return resolved


def validate_setting_names(
    names: Iterable[str], valid_names: Sequence[str], regressor_name: str
) -> None:
    for name in names:
        if name not in valid_names:
            raise CohortcastError(
                f"Unknown setting {name}; {regressor_name} has {', '.join(valid_names)}."
            )


FAMILIES: dict[str, type[Settings]] = {
    cls.family: cls for cls in (Tree, Forest, Boosting, Supplied)
}

# Small presets for trial runs and the built-in queries; they train in seconds.
QUICK_FOREST = Forest(n_trees=10, max_depth=5)
QUICK_BOOSTING = Boosting(n_trees=10, learning_rate=0.5, max_depth=3)
