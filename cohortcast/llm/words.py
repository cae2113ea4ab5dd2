"""Vectorized tokenization of text batches that avoids creating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from cohortcast.llm.arrays import binary_array, get_bytes_and_offsets, run_offsets

WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
_SPACE = ord(" ")


class Words(NamedTuple):
    """Dictionary-encoded words. The words of text ``i`` are ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word. Hashes are stable across batches."""
        hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(hashes, np.uint64, len(self.vocabulary))


def split_words(texts: pa.Array, separators: bytes, lower: bool) -> Words:
    """Split texts on runs of ASCII ``separators``, lowercasing A-Z if ``lower`` is set. Null texts yield no words."""
    table = bytes.maketrans(separators, b" " * len(separators))
    data, text_offsets = get_bytes_and_offsets(texts)
    data = np.frombuffer(
        data.tobytes().translate(table.lower() if lower else table), np.uint8
    )
    in_word = data != _SPACE
    after_boundary = np.append(True, ~in_word)
    after_boundary[text_offsets] = True
    is_start = in_word & after_boundary[:-1]
    encoded = binary_array(
        data[in_word], run_offsets(is_start[in_word])
    ).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(is_start), text_offsets),
    )
