"""Encode raw predictors as feature vectors: imputed numeric values, then one indicator per training category."""

from __future__ import annotations

from collections.abc import Collection, Hashable, Mapping, Sequence
from itertools import groupby
from typing import Any, NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    nvl,
    struct,
    to_json,
    zip_with,
)
from pyspark.sql.types import ArrayType

from cohortcast.functions.literals import array_literal
from cohortcast.functions.missing import as_category, as_number
from cohortcast.learning.problem import Problem
from cohortcast.learning.vocabulary import Vocabulary, fit_vocabularies
from cohortcast.operators.joins import join_many_to_one
from cohortcast.operators.quantiles import summarise_pools
from cohortcast.session import run_concurrently
from cohortcast.sources.parquet import load_table, save_table

FEATURES = "features"


class FeatureSlots(NamedTuple):
    """The contiguous vector slots of one raw predictor, and the number of levels per slot (0 if numeric)."""

    predictor: str
    n_slots: int
    n_levels: int


class FeatureEncoderModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the vector column ``features``. An unseen category is one-hot encoded as all zeros.

    Fitted values enter the query plan as array literals rather than as one expression per column, which keeps
    the generated code small enough for the JVM to compile. The categories of a high-cardinality predictor are
    joined from a lookup table instead, with the same result.
    """

    medians = Param(
        Params._dummy(), "medians", "fill value by numeric predictor, in slot order"
    )
    modes = Param(Params._dummy(), "modes", "fill value by categorical predictor")
    categories = Param(
        Params._dummy(),
        "categories",
        "by predictor in slot order, its categories or their number",
    )
    table = Param(
        Params._dummy(),
        "table",
        "where the categories lie that are given only by their number",
    )
    one_hot = Param(
        Params._dummy(),
        "one_hot",
        "whether a category gets its own slot, or a number in one slot",
    )

    @classmethod
    def from_statistics(
        cls,
        medians: Mapping[str, float | None],
        vocabulary: Vocabulary,
        one_hot: bool = True,
    ) -> FeatureEncoderModel:
        """Build an encoder from fitted statistics. A predictor whose values are all missing gets no slot."""
        valid_medians = {
            name: median for name, median in medians.items() if median is not None
        }
        return cls()._set(
            medians=valid_medians, one_hot=one_hot, **vocabulary._asdict()
        )

    @classmethod
    def from_record(
        cls, record: Mapping[str, Any], table_path: str
    ) -> FeatureEncoderModel:
        """Restore an encoder from :meth:`to_record` output and the table :meth:`copy_table` saved at ``table_path``."""
        return cls()._set(**record, table=table_path)

    def to_record(self) -> dict[str, Any]:
        """Return all fitted params except the lookup table as JSON-serializable values."""
        return {
            param.name: self.getOrDefault(param)
            for param in self.params
            if param.name != "table"
        }

    def with_one_hot(self, one_hot: bool) -> FeatureEncoderModel:
        """Return a copy with the same fill values and categories, using one-hot or ordinal encoding."""
        return self.copy({self.one_hot: one_hot})

    def copy_table(self, spark: SparkSession, path: str) -> None:
        """Copy the category lookup table, if there is one, to ``path``."""
        source = self.getOrDefault(self.table)
        if source != path and any(
            isinstance(known, int)
            for known in self.getOrDefault(self.categories).values()
        ):
            save_table(load_table(spark, source), path)

    def blocks(self) -> list[FeatureSlots]:
        """Return the layout of the feature vector, one entry per predictor."""
        blocks = [FeatureSlots(name, 1, 0) for name in self.getOrDefault(self.medians)]
        for name, known in self.getOrDefault(self.categories).items():
            size = known if isinstance(known, int) else len(known)
            blocks.append(
                FeatureSlots(name, size, 2)
                if self.getOrDefault(self.one_hot)
                else FeatureSlots(name, 1, size)
            )
        return blocks

    @property
    def n_slots(self) -> int:
        return sum(block.n_slots for block in self.blocks())

    @property
    def n_levels(self) -> int:
        """The maximum number of levels in any slot."""
        return max((block.n_levels for block in self.blocks()), default=0)

    def encode(
        self,
        dataset: DataFrame,
        only: Collection[str] | None = None,
        output_col: str = FEATURES,
    ) -> DataFrame:
        """Add the feature vectors as ``output_col``. With ``only``, other predictors aren't read and their slots are 0."""
        selected = (
            {block.predictor for block in self.blocks()} if only is None else set(only)
        )
        part_cols = []

        def next_part_col() -> str:
            part_cols.append(f"_part{len(part_cols)}")
            return part_cols[-1]

        if self.getOrDefault(self.medians):
            dataset = self._with_numbers(dataset, selected, next_part_col())
        encode_inline = (
            self._with_indicators
            if self.getOrDefault(self.one_hot)
            else self._with_category_numbers
        )
        for in_table, group in groupby(
            self.getOrDefault(self.categories).items(),
            lambda item: isinstance(item[1], int),
        ):
            if in_table:
                for name, size in group:
                    dataset = self._with_joined(
                        dataset, name, size, name in selected, next_part_col()
                    )
            else:
                dataset = encode_inline(dataset, dict(group), selected, next_part_col())
        return (
            VectorAssembler(inputCols=part_cols, outputCol=output_col)
            .transform(dataset.drop(output_col))
            .drop(*part_cols)
        )

    def with_place(self, dataset: DataFrame, name: str, output_col: str) -> DataFrame:
        """Add the lookup table index of a predictor's imputed category as ``output_col``; null if it is unseen."""
        categories_df = load_table(
            dataset.sparkSession, self.getOrDefault(self.table)
        ).filter(col("feature") == name)
        lookup_df = categories_df.select(
            col("category").alias("_category"), col("place").alias(output_col)
        )
        imputed = coalesce(as_category(name), lit(self.getOrDefault(self.modes)[name]))
        joined_df = join_many_to_one(
            dataset.withColumn("_category", imputed),
            lookup_df,
            "_category",
            validate=False,
        )
        return joined_df.drop("_category")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Encode for fitting. The level metadata makes trees consider every category, not just those in a row sample."""
        attributes = {}
        for index, n_levels in enumerate(
            block.n_levels for block in self.blocks() for _ in range(block.n_slots)
        ):
            attr_type, details = (
                ("nominal", {"num_vals": n_levels}) if n_levels else ("numeric", {})
            )
            attributes.setdefault(attr_type, []).append({"idx": index, **details})
        metadata = {"ml_attr": {"num_attrs": self.n_slots, "attrs": attributes}}
        return self.encode(dataset).withMetadata(FEATURES, metadata)

    def _with_numbers(
        self, dataset: DataFrame, selected: Collection[str], output_col: str
    ) -> DataFrame:
        medians = self.getOrDefault(self.medians)
        values = array(
            *[as_number(name) if name in selected else lit(0.0) for name in medians]
        )
        imputed = zip_with(values, array_literal(list(medians.values()), "double"), nvl)
        return _with_vector(dataset, output_col, array_to_vector(imputed), len(medians))

    def _with_indicators(
        self,
        dataset: DataFrame,
        categories: Mapping[str, list[str]],
        selected: Collection[str],
        output_col: str,
    ) -> DataFrame:
        """One-hot encode the predictors with one shared hash lookup of ``predictor index=category`` terms."""
        modes = self.getOrDefault(self.modes)
        prefixes = {name: f"{index}=" for index, name in enumerate(categories)}
        rules = {
            name: {"prefix": prefixes[name], "fill": modes[name]}
            for name in categories
            if name in selected
        }
        terms = zip_with(
            array(*map(as_category, rules)),
            array_literal(list(rules.values()), "struct<prefix: string, fill: string>"),
            lambda value, rule: concat(rule["prefix"], coalesce(value, rule["fill"])),
        )
        vocabulary = [
            prefixes[name] + value
            for name, values in categories.items()
            for value in values
        ]
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "_terms", output_col
        )
        return vectorizer.transform(dataset.withColumn("_terms", terms)).drop("_terms")

    def _with_category_numbers(
        self,
        dataset: DataFrame,
        categories: Mapping[str, list[str]],
        selected: Collection[str],
        output_col: str,
    ) -> DataFrame:
        """Ordinal-encode each predictor as its zero-based category index, or -1 for an unseen category."""
        modes = self.getOrDefault(self.modes)
        indices = zip_with(
            array(
                *[
                    as_category(name) if name in selected else lit(known[0])
                    for name, known in categories.items()
                ]
            ),
            array_literal(
                [
                    {"known": known, "fill": modes[name]}
                    for name, known in categories.items()
                ],
                "struct<known: array<string>, fill: string>",
            ),
            lambda value, rule: (
                array_position(rule["known"], coalesce(value, rule["fill"])) - 1
            ).cast("double"),
        )
        return _with_vector(
            dataset, output_col, array_to_vector(indices), len(categories)
        )

    def _with_joined(
        self,
        dataset: DataFrame,
        name: str,
        size: int,
        is_selected: bool,
        output_col: str,
    ) -> DataFrame:
        """Encode a predictor whose categories are stored in the lookup table."""
        one_hot = self.getOrDefault(self.one_hot)
        index = lit(None if one_hot else 0).cast("int")
        if is_selected:
            dataset = self.with_place(dataset, name, "_place")
            index = col("_place")
        vector = (
            _one_hot_vector(index, size)
            if one_hot
            else array_to_vector(array(coalesce(index, lit(-1))))
        )
        return _with_vector(dataset, output_col, vector, size if one_hot else 1).drop(
            "_place"
        )


def _with_vector(dataset: DataFrame, name: str, vector: Column, size: int) -> DataFrame:
    """Add a vector column with size metadata, so the assembler doesn't run a job to infer the size from the first row."""
    return dataset.select(
        "*", vector.alias(name, metadata={"ml_attr": {"num_attrs": size}})
    )


def _one_hot_vector(index: Column, size: int) -> Column:
    """Return a sparse vector with 1 at ``index``, or all zeros if it is null. Spark can only build one from JSON."""
    indices = array_compact(array(index))
    ones = array_repeat(lit(1.0), F.size(indices))
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": ones}
    vector_json = to_json(
        array(struct(*(value.alias(name) for name, value in fields.items())))
    )
    return from_json(vector_json, ArrayType(VectorUDT()))[0]


class FeatureEncoder(Estimator):
    """Learns fill values and categories; usable as the first stage of any ``pyspark.ml`` pipeline."""

    def __init__(self, problem: Problem):
        super().__init__()
        self.problem = problem

    def _fit(self, dataset: DataFrame) -> FeatureEncoderModel:
        return fit_encoders(
            dataset.withColumn("_fold", lit(0)), self.problem, "_fold", {"all": [0]}
        )["all"]


def fit_encoders(
    df: DataFrame,
    problem: Problem,
    fold_col: str,
    pools: Mapping[Hashable, Sequence[int]],
) -> dict[Hashable, FeatureEncoderModel]:
    """Fit one encoder per named pool of folds, using only that pool's rows. All pools share the same scans."""
    summaries, vocabularies = run_concurrently(
        df.sparkSession,
        lambda: summarise_pools(df, problem.numeric, fold_col, pools),
        lambda: fit_vocabularies(
            df,
            problem.categorical,
            fold_col,
            list(pools.values()),
            problem.listed_categories,
        ),
    )
    return {
        pool: FeatureEncoderModel.from_statistics(
            {name: summary.median for name, summary in summaries[pool].items()},
            vocabulary,
            problem.one_hot,
        )
        for pool, vocabulary in zip(pools, vocabularies, strict=True)
    }
