"""Score document quality with a calibrated two-layer network over pooled random-indexing word vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortcast.llm.arrays import list_array
from cohortcast.llm.documents import sample_labelled_docs, text_or_empty
from cohortcast.llm.network import Network, fit_calibrated_network
from cohortcast.llm.random_indexing import N_FEATURES, WordVectors
from cohortcast.llm.tasks import make_arrow_udf

MAX_TRAINING_ROWS = 20_000


@dataclass(frozen=True)
class QualityClassifier:
    """Word vectors and a network trained on their pooled features; about 8 MB regardless of corpus size."""

    vectors: WordVectors
    network: Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
        seed: int = 0,
    ) -> QualityClassifier:
        """Fit word vectors on all ``docs`` and train the network on up to ``max_training_rows`` labelled documents.

        ``labels`` has ``doc_id`` and ``label`` columns, where 1 means high quality. Null labels and ids are ignored.
        If either class is missing, every text scores the smoothed positive rate, which is 0.5 with no labels at all.
        """
        spark = docs.sparkSession
        vectors = WordVectors.learn(docs, seed)
        broadcast_vectors = spark.sparkContext.broadcast(vectors)

        def extract_features(texts: pa.Array) -> pa.Array:
            return list_array(
                broadcast_vectors.value.pool(texts).ravel(),
                np.arange(len(texts) + 1) * N_FEATURES,
            )

        features_column = make_arrow_udf(spark, extract_features, "array<double>")(
            "text"
        ).alias("features")
        sample = sample_labelled_docs(docs, labels, max_training_rows).select(
            "doc_id", "label", features_column
        )
        sample = sample.toArrow().sort_by("doc_id")
        broadcast_vectors.unpersist()
        features = (
            sample["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, N_FEATURES)
        )
        return cls(
            vectors, fit_calibrated_network(features, sample["label"].to_numpy(), seed)
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return self.network.probabilities(self.vectors.pool(texts))

    def score(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """Add ``column`` with the probability that each document is high quality, based only on its full text.

        All rows and columns are preserved; an existing ``column`` is overwritten. Null text is scored as empty.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        score_udf = make_arrow_udf(
            docs.sparkSession,
            lambda texts: pa.array(model.value.probabilities(texts)),
            "double",
        )
        return docs.withColumn(column, score_udf(text_or_empty()))
