"""Deobfuscate words such as ``1d10t``, ``i d i o t`` and ``idiooot`` with a noisy-channel model.

Each suspicious span is expanded into a lattice in which a character can be kept, replaced by a lookalike letter,
or deleted. Viterbi decoding finds the minimum-cost path, where the cost is the channel cost of each edit plus the
cost of the output under a character language model trained on the corpus. Costs are in nats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cache
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortcast.llm.arrays import (
    get_bytes_and_offsets,
    merge_intervals,
    lengths_to_offsets,
)
from cohortcast.llm.documents import text_or_empty
from cohortcast.llm.tasks import aggregate_text_counts

# Maps each leetspeak character to the letters it can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
}
SEPARATORS = " .-_*"
_LOOKALIKE_COST = 1.5
_LITERAL_COST = 6.0
_SEPARATOR_COST = 1.0
_DOUBLING_COST = 2.5
_FURTHER_REPEAT_COST = 0.2

# Model alphabet: a word boundary, a-z, and a few buckets for all other letters.
_BREAK = 0
_ALPHABET = 32
_ORDER = 4
_CONTEXTS = _ALPHABET ** (_ORDER - 1)
_SMOOTHING = 4.0
_SYMBOL_OF_BYTE = np.zeros(256, np.uint8)
_SYMBOL_OF_BYTE[ord("a") : ord("z") + 1] = _SYMBOL_OF_BYTE[ord("A") : ord("Z") + 1] = (
    np.arange(1, 27)
)
_SYMBOL_OF_BYTE[0xC0:] = 27 + np.arange(0xC0, 0x100) % 5

_SUSPICIOUS = re.compile(
    r"""(?<![\w@$!])(?:
        (?:[\w@$!][ .*-]){2,}[\w@$!](?![\w@$])                  # single characters, spaced out
      | (?=[^\W\d_]*(?:[\d@$_]|[!.*-][\w@$])|\w*?(\w)\1\1)      # a word with a sign in it or a tripled letter
        [\w@$!]+(?:[.*-][\w@$!]+)*(?<!!)
    )""",
    re.VERBOSE,
)
_LETTER, _SIGN, _MARK, _SEPARATOR, _GAP = (1 << bit for bit in range(5))
_KINDS = {
    _LETTER: ascii_lowercase,
    _SIGN: digits + "@$_",
    _MARK: "!.*-",
    _SEPARATOR: " .*-",
    _GAP: " \n",
}
_KIND_OF_CODE = bytes(
    sum(kind for kind, chars in _KINDS.items() if chr(code) in chars)
    for code in range(256)
)
_DECODE_CACHE_SIZE = 200_000
_MAX_CACHED_LENGTH = 64


class Deobfuscator:
    """A character 4-gram language model with a Viterbi decoder."""

    def __init__(self, counts: np.ndarray) -> None:
        """Build the model from 4-gram ``counts``, smoothing each order towards the next lower order."""
        probabilities = np.full(_ALPHABET, 1 / _ALPHABET)
        for order in range(1, _ORDER + 1):
            freqs = counts.reshape(-1, *[_ALPHABET] * order).sum(axis=0)
            probabilities = (freqs + _SMOOTHING * probabilities) / (
                freqs.sum(axis=-1, keepdims=True) + _SMOOTHING
            )
        self._costs = -np.log(probabilities).astype(np.float32).ravel()
        self._readings: dict[str, str] = {}

    @classmethod
    def learn(cls, docs: DataFrame) -> Deobfuscator:
        """Fit the model by counting the 4-grams of every text in ``docs``."""
        return cls(
            aggregate_text_counts(
                docs.select(text_or_empty()), _add_ngrams, _CONTEXTS * _ALPHABET
            )
        )

    def restore(self, text: str) -> str:
        """Lowercase ``text`` and replace each suspicious span with its most likely decoding."""
        return self.restore_all([text])[0]

    def restore_all(self, texts: Sequence[str]) -> list[str]:
        """Apply :meth:`restore` to a batch of texts. A vectorized prefilter limits where the slow regex runs."""
        lowered = [text.lower() for text in texts]
        offsets = lengths_to_offsets(
            np.array([len(text) + 1 for text in lowered], np.int64)
        )
        starts, ends = _find_candidate_spans("\n".join(lowered))
        rows = np.searchsorted(offsets, starts, "right") - 1
        parts = [[] for _ in texts]
        cursors = [0] * len(texts)
        for row, start, end in zip(
            rows.tolist(),
            (starts - offsets[rows]).tolist(),
            (ends - offsets[rows]).tolist(),
        ):
            parts[row] += lowered[row][cursors[row] : start], _SUSPICIOUS.sub(
                self._reading, lowered[row][start:end]
            )
            cursors[row] = end
        return [
            "".join([*row_parts, text[cursor:]])
            for row_parts, text, cursor in zip(parts, lowered, cursors)
        ]

    def text_cost(self, text: str) -> float:
        """Return the negative log-likelihood of the words in ``text`` under the language model."""
        ngrams = _ngrams(pa.array([text]))
        return float(self._costs[ngrams[ngrams != 0]].sum())

    def decode(self, span: str) -> tuple[float, str]:
        """Return the cost and decoded text of the minimum-cost path through the lattice of ``span``."""
        costs = memoryview(self._costs)
        # Maps each model context to its minimum cost and a backpointer chain of (previous, output) pairs.
        paths: dict[int, tuple[float, tuple | None]] = {_BREAK: (0.0, None)}
        for candidates in (*build_lattice(span), [(" ", 0.0)]):
            next_paths: dict[int, tuple[float, tuple | None]] = {}
            for output, channel_cost in candidates:
                symbol = _symbol(output) if output else None
                for context, (cost, backpointer) in paths.items():
                    cost += channel_cost
                    if symbol or (symbol == _BREAK and context != _BREAK):
                        cost += costs[context * _ALPHABET + symbol]
                        context = (
                            (context * _ALPHABET + symbol) % _CONTEXTS
                            if symbol
                            else _BREAK
                        )
                    if context not in next_paths or cost < next_paths[context][0]:
                        next_paths[context] = (cost, (backpointer, output))
            paths = next_paths
        cost, (backpointer, _) = paths[_BREAK]
        outputs = []
        while backpointer:
            backpointer, output = backpointer
            outputs.append(output)
        return cost, "".join(reversed(outputs))

    def _reading(self, match: re.Match[str]) -> str:
        span = match[0]
        decoded = self._readings.get(span)
        if decoded is None:
            decoded = self.decode(span)[1] if any(map(str.isalpha, span)) else span
            if (
                len(span) <= _MAX_CACHED_LENGTH
                and len(self._readings) < _DECODE_CACHE_SIZE
            ):
                self._readings[span] = decoded
        return decoded


def build_lattice(span: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the candidate outputs and their channel costs for each character in ``span``."""
    previous, repeats = "", 0
    for character in span:
        repeats = repeats + 1 if character == previous else 0
        previous = character
        letters = LOOKALIKES.get(character, "")
        candidates = [(character, _LITERAL_COST if letters and not repeats else 0.0)]
        candidates += [(letter, _LOOKALIKE_COST) for letter in letters]
        if character in SEPARATORS:
            candidates.append(("", _SEPARATOR_COST))
        elif repeats:
            candidates.append(
                ("", _DOUBLING_COST if repeats == 1 else _FURTHER_REPEAT_COST)
            )
        yield candidates


def _find_candidate_spans(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets of whole-word, single-line spans that cover all suspicious text."""
    codes = np.frombuffer(f"\n\n{text}\n\n\n\n".encode("utf-32-le"), "<u4")
    kinds = np.frombuffer(
        np.minimum(codes, 128).astype(np.uint8).tobytes().translate(_KIND_OF_CODE),
        np.uint8,
    )
    size = len(text)

    def shift(values: np.ndarray, offset: int) -> np.ndarray:
        return values[2 + offset : 2 + offset + size]

    is_separator = (kinds & _SEPARATOR) != 0
    is_letter = kinds == _LETTER
    is_space = (kinds & _GAP) != 0
    flagged = (shift(kinds, 0) == _SIGN) | (
        ((shift(kinds, 0) & _MARK) != 0) & ~shift(is_space, 1)
    )
    flagged |= (
        (shift(codes, 0) == shift(codes, 1))
        & (shift(codes, 0) == shift(codes, 2))
        & ~shift(is_space, 0)
    )
    is_delimited = shift(is_separator, 0) & ~shift(is_space, 1) & shift(is_separator, 2)
    spaced_out = np.flatnonzero(
        is_delimited & ~shift(is_letter, -2) & ~shift(is_letter, 4)
    )
    flagged = np.flatnonzero(flagged)
    spaces = np.flatnonzero(is_space) - 2
    starts = np.concatenate([flagged, spaced_out])
    ends = np.concatenate([flagged, spaced_out + 2])
    return merge_intervals(
        spaces[np.searchsorted(spaces, starts) - 1] + 1,
        spaces[np.searchsorted(spaces, ends, "right")],
    )


@cache
def _symbol(character: str) -> int:
    return int(_SYMBOL_OF_BYTE[character.encode()[0]])


def _add_ngrams(counts: np.ndarray, texts: pa.Array) -> None:
    np.add.at(counts, _ngrams(texts), 1)
    counts[0] = 0


def _ngrams(texts: pa.Array) -> np.ndarray:
    """Encode each symbol and the preceding letters of its word as an n-gram id; repeated word boundaries map to 0."""
    data, offsets = get_bytes_and_offsets(texts)
    data = np.insert(data, offsets, ord(" "))
    symbols = np.concatenate(
        [np.zeros(_ORDER, np.int32), _SYMBOL_OF_BYTE.take(data[data >> 6 != 2])]
    )
    ngrams, in_word = symbols[_ORDER:].copy(), True
    for lag in range(1, _ORDER):
        lagged = symbols[_ORDER - lag : -lag]
        in_word = in_word & (lagged != _BREAK)
        ngrams += lagged * in_word * _ALPHABET**lag
    return ngrams
