"""Ridge regression with an L2 penalty that is invariant to the scale of the label."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import stddev_pop


class Ridge(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol):
    """Minimises the mean squared error plus ``penalty`` times the sum of squared weights.

    Features are scaled to unit variance for the penalty. Constant features get zero weight, and the intercept
    is not penalised.
    """

    penalty = Param(
        Params._dummy(),
        "penalty",
        "weight of the sum of squared weights",
        TypeConverters.toFloat,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(penalty=1.0)

    def _fit(self, dataset: DataFrame) -> LinearRegressionModel:
        # Compensate for MLlib dividing its penalty by the label's standard deviation.
        label_std = dataset.agg(stddev_pop(self.getLabelCol())).first()[0]
        return LinearRegression(
            featuresCol=self.getFeaturesCol(),
            labelCol=self.getLabelCol(),
            predictionCol=self.getPredictionCol(),
            regParam=self.getOrDefault(self.penalty) * label_std,
        ).fit(dataset)
