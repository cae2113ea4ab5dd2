"""Random indexing word vectors, learned in a single pass over the corpus and pooled per document.

Every word has a fixed sparse *index vector* of random signs. Its *context vector* is the sum of the index vectors
of adjacent words, over all its occurrences. Words are hashed into a fixed-size table, so the model doesn't grow
with the vocabulary. Words of different *shapes* (the character classes they contain) never share a row, and part
of each index vector is shared within a shape, so rare words of the same shape get similar vectors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortcast.llm.arrays import (
    get_bytes_and_offsets,
    mix,
    offsets_to_parent_indices,
    run_start_mask,
)
from cohortcast.llm.documents import text_or_empty
from cohortcast.llm.tasks import aggregate_text_counts
from cohortcast.llm.words import WHITESPACE, split_words

DIMENSIONS = 64
N_FEATURES = DIMENSIONS + 2
_SIGNS_PER_WORD = 4
_SIGNS_PER_SHAPE = 4
_SHAPE_PRIOR = 20.0
# Pseudo-count of average words added during pooling, so that short texts don't get extreme features.
_PRIOR_WORDS = 4
_POOLED_AT_ONCE = 2048
_FEATURE_SCALE = np.array([4.0] * DIMENSIONS + [1.0, 8.0])

_LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL = (1 << bit for bit in range(5))
_N_SHAPES = 32
_ROWS_OF_SHAPE = np.where(np.arange(_N_SHAPES) == _LOWER, 16_384, 512)
_FIRST_ROW_OF_SHAPE = np.cumsum(_ROWS_OF_SHAPE) - _ROWS_OF_SHAPE
N_ROWS = int(_ROWS_OF_SHAPE.sum())


def _classify_byte(byte: int) -> int:
    character = chr(byte)
    if not character.isascii():
        return 0
    if character.isalpha():
        return _LOWER if character.islower() else _UPPER
    if character.isdigit():
        return _DIGIT
    return _PUNCTUATION if character in ".,;:!?'\"()-" else _SYMBOL


_KIND_OF_BYTE = np.array([_classify_byte(byte) for byte in range(256)], np.uint8)


@dataclass(frozen=True)
class WordVectors:
    """Embedding table. Each row is the sum of the L2-normalized index and context vectors, minus the corpus mean."""

    table: np.ndarray

    @classmethod
    def learn(cls, docs: DataFrame, seed: int = 0) -> WordVectors:
        """Learn word vectors by accumulating the context of every word occurrence in ``docs``."""
        width = DIMENSIONS + 1

        def add_contexts(counters: np.ndarray, texts: pa.Array) -> None:
            rows, offsets = _table_rows(texts)
            np.add.at(counters, rows * width + DIMENSIONS, 1)
            # Exclude a word from its own context, or one document that repeats it could distort its vector.
            bigram_ends = np.flatnonzero(
                ~run_start_mask(offsets_to_parent_indices(offsets))
                & run_start_mask(rows)
            )
            row_starts = (
                np.concatenate([rows[bigram_ends - 1], rows[bigram_ends]]) * width
            )
            neighbours = np.concatenate([rows[bigram_ends], rows[bigram_ends - 1]])
            for dims, signs in zip(*_index_vectors(seed)):
                np.add.at(counters, row_starts + dims[neighbours], signs[neighbours])

        counters = aggregate_text_counts(
            docs.select(text_or_empty()), add_contexts, N_ROWS * width
        ).reshape(N_ROWS, width)
        contexts = counters[:, :DIMENSIONS]
        occurrences = counters[:, DIMENSIONS]
        index_vectors = np.zeros((N_ROWS, DIMENSIONS))
        for dims, signs in zip(*_index_vectors(seed)):
            index_vectors[np.arange(N_ROWS), dims] += signs
        # Rare and unseen words back off to the aggregate context of their shape.
        shape_contexts = np.repeat(
            _l2_normalize(np.add.reduceat(contexts, _FIRST_ROW_OF_SHAPE)),
            _ROWS_OF_SHAPE,
            axis=0,
        )
        table = _l2_normalize(index_vectors) + _l2_normalize(
            contexts + _SHAPE_PRIOR * shape_contexts
        )
        return cls(
            (table - occurrences @ table / max(occurrences.sum(), 1)).astype(np.float32)
        )

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean word vector, mean squared norm and mean dot product of adjacent word vectors.

        The means are scaled so that differences between typical texts are well below 1.
        """
        rows, offsets = _table_rows(texts)
        sums = np.zeros((len(texts), N_FEATURES))
        for total, text_start, text_stop in zip(
            sums, offsets[:-1].tolist(), offsets[1:].tolist()
        ):
            for start in range(text_start, text_stop, _POOLED_AT_ONCE):
                # Read one extra word to include the pair that crosses the chunk boundary.
                vectors = self.table.take(
                    rows[start : min(start + _POOLED_AT_ONCE + 1, text_stop)], axis=0
                )
                chunk = vectors[:_POOLED_AT_ONCE]
                total[:DIMENSIONS] += chunk.sum(axis=0)
                total[DIMENSIONS:] += np.vdot(chunk, chunk), np.vdot(
                    vectors[:-1], vectors[1:]
                )
        return _FEATURE_SCALE * sums / (np.diff(offsets)[:, None] + _PRIOR_WORDS)


def _table_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding table row of every word, and each text's offset into those rows."""
    words = split_words(texts, WHITESPACE, lower=False)
    data, byte_offsets = get_bytes_and_offsets(words.vocabulary)
    shapes = np.bitwise_or.reduceat(_KIND_OF_BYTE[data], byte_offsets[:-1])
    # Words with no ASCII characters share the larger row range of lowercase words.
    shapes[shapes == 0] = _LOWER
    hashes = (words.vocabulary_hashes() >> 1).view(np.int64)
    return (_FIRST_ROW_OF_SHAPE[shapes] + hashes % _ROWS_OF_SHAPE[shapes])[
        words.ids
    ], words.offsets


@lru_cache(maxsize=1)
def _index_vectors(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the dimension indices and signs of the non-zero entries, both indexed by ``[entry, table row]``."""
    shape_ids = N_ROWS + np.repeat(np.arange(_N_SHAPES), _ROWS_OF_SHAPE)
    hash_keys = np.array(
        [np.arange(N_ROWS)] * _SIGNS_PER_WORD + [shape_ids] * _SIGNS_PER_SHAPE
    )
    entries = np.arange(len(hash_keys))[:, None]
    random_bits = (
        mix(mix(hash_keys * len(hash_keys) + entries + 1) + np.uint64(seed)) >> 1
    ).view(np.int64)
    # Entries use disjoint ranges of dimensions so that they can't cancel out.
    dims_per_entry = DIMENSIONS // len(hash_keys)
    return (
        entries * dims_per_entry + (random_bits >> 1) % dims_per_entry,
        2 * (random_bits & 1) - 1,
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
