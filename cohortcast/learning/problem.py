"""Column roles for a regression problem: key, label, and numeric and categorical predictors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortcast.functions.missing import as_category, as_number

_NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal")
_CATEGORICAL_TYPES = ("string", "boolean")


@dataclass(frozen=True)
class Problem:
    """A regression problem. ``predictors`` is in column order; model input is ``numeric``, then ``categorical``.

    With ``one_hot``, each category has its own feature slot and a split tests a single category. Otherwise, each
    predictor has one slot and a split tests a set of categories, which makes large fits several times cheaper.

    Up to ``listed_categories`` categories are stored inline in the model. Higher-cardinality predictors are joined
    to a lookup table instead, which changes the query plan but not the predictions.
    """

    key: str
    label: str
    predictors: tuple[str, ...]
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    one_hot: bool = True
    listed_categories: int = 100_000

    @classmethod
    def from_types(
        cls,
        dtypes: Sequence[tuple[str, str]],
        key: str,
        label: str,
        category_codes: Sequence[str] = (),
    ) -> Problem:
        """Infer roles from ``dtypes``: numbers are numeric, strings and booleans categorical, other types ignored.

        Numeric columns listed in ``category_codes`` are treated as categorical and placed after the other
        categorical columns. The key and the label are never predictors.
        """

        def columns_of_type(types: tuple[str, ...]) -> list[str]:
            return [
                name
                for name, dtype in dtypes
                if name not in (key, label) and dtype.partition("(")[0] in types
            ]

        code_cols = [
            name for name in category_codes if name in columns_of_type(_NUMERIC_TYPES)
        ]
        return cls(
            key,
            label,
            predictors=tuple(columns_of_type(_NUMERIC_TYPES + _CATEGORICAL_TYPES)),
            numeric=tuple(
                name
                for name in columns_of_type(_NUMERIC_TYPES)
                if name not in code_cols
            ),
            categorical=(*columns_of_type(_CATEGORICAL_TYPES), *code_cols),
        )

    def roles(self) -> dict[str, str]:
        """Map each predictor to ``numeric`` or ``categorical``, in feature vector order."""
        return dict.fromkeys(self.numeric, "numeric") | dict.fromkeys(
            self.categorical, "categorical"
        )

    @property
    def categorical_in_column_order(self) -> list[str]:
        return [name for name in self.predictors if name in self.categorical]


def project_features(df: DataFrame, problem: Problem) -> DataFrame:
    """Select the key, the label if present, numeric predictors as doubles and categorical predictors as strings."""
    numeric_cols = [name for name in (problem.label,) if name in df.columns] + list(
        problem.numeric
    )
    cast_exprs = [*map(as_number, numeric_cols), *map(as_category, problem.categorical)]
    return df.select(problem.key, *cast_exprs).toDF(
        problem.key, *numeric_cols, *problem.categorical
    )
