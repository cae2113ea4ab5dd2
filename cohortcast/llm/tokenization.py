"""Encode text as token ids with a ``tokenizers`` file, using a word cache to avoid re-encoding repeated words."""

from __future__ import annotations

import codecs
import json
import os
from functools import cached_property
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE

from cohortcast.errors import MissingInputError
from cohortcast.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    mix,
    lengths_to_offsets,
    concat_ranges,
)

TOKEN_DTYPE = np.dtype("<u4")
_WORDS_PER_CALL = 256

# The normalizers and pre-tokenizers of the two byte-level BPE families whose tokens never cross a word boundary.
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
_LOWERCASE_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_LEVEL_PRE_TOKENIZER = {
    "type": "Sequence",
    "pretokenizers": [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        _BYTE_LEVEL_PRE_TOKENIZER | {"use_regex": False},
    ],
}
_WORDWISE_CONFIGS = (
    (None, _BYTE_LEVEL_PRE_TOKENIZER),
    (_LOWERCASE_NORMALIZER, _WORD_LEVEL_PRE_TOKENIZER),
)
# A space followed by Latin-1 letters, matched as UTF-8 bytes.
_PLAIN_WORD_PATTERN = r"^ (?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+$"
# Byte-level models map bytes with no printable Latin-1 character to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise MissingInputError(
            f"Name the folder that holds {name}, or set TOKENIZER_DIR."
        )
    return os.path.join(tokenizer_dir, name)


def broadcast_encoder(
    spark: SparkSession, path: str, end_id: int
) -> Broadcast[Encoder]:
    """Broadcast an encoder for the tokenizer at ``path``, so executors don't need a copy of the file."""
    with open(path, encoding="utf-8") as tokenizer_file:
        return spark.sparkContext.broadcast(Encoder(tokenizer_file.read(), end_id))


class Encoder:
    """Produces the token ids of ``Tokenizer.encode(text, add_special_tokens=False)``, followed by ``end_id``.

    If the tokenizer is known to encode words independently, texts are split into words and encoded through a
    bounded cache. Otherwise texts are encoded whole. Padding and truncation are disabled.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        self._definition = definition
        self._end_id = end_id
        self.wordwise = _supports_wordwise_encoding(json.loads(definition))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their offsets. Null text is treated as empty."""
        data, text_offsets = get_bytes_and_offsets(texts)
        boundaries = (
            _word_boundaries(data) if self.wordwise else np.zeros(len(data) + 1, bool)
        )
        boundaries[text_offsets] = True
        boundaries = np.flatnonzero(boundaries)
        words = binary_array(data, boundaries).dictionary_encode()
        ids, starts, token_counts = self._encode_words(words.dictionary)

        word_indices = words.indices.to_numpy().astype(np.int64)
        lengths = token_counts.take(word_indices)
        ids = ids.take(concat_ranges(starts.take(word_indices), lengths))
        offsets = lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)]
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        if self.wordwise:
            # Disable the BPE model's own cache: it would only see new words, and cost more than encoding them.
            model = json.loads(tokenizer.to_str())["model"]
            options = {
                name: value
                for name, value in model.items()
                if name != "type" and value is not None
            }
            tokenizer.model = BPE(
                **options
                | {"merges": [*map(tuple, model["merges"])], "cache_capacity": 0}
            )
        return tokenizer

    @cached_property
    def _cache(self) -> _WordCache:
        return _WordCache()

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode distinct words, returning a flat array of token ids and each word's start offset and token count."""
        keys = self._cache.keys_of(words)
        cached_ids, token_counts = self._cache.look_up(keys)
        misses = np.flatnonzero(token_counts < 0)
        is_plain = (
            pc.match_substring_regex(words.take(misses), _PLAIN_WORD_PATTERN).to_numpy(
                False
            )
            & self.wordwise
        )
        plain_misses = misses[is_plain]
        other_misses = misses[~is_plain]
        misses = np.concatenate([plain_misses, other_misses])
        encoded = self._through_model(
            words.take(plain_misses)
        ) + self._through_tokenizer(words.take(other_misses))
        token_counts[misses] = np.fromiter(map(len, encoded), np.int64, len(encoded))
        new_ids = np.fromiter(chain.from_iterable(encoded), TOKEN_DTYPE)
        self._cache.store(keys[misses], new_ids, token_counts[misses])

        starts = np.arange(len(words)) * _WordCache.MAX_IDS
        starts[misses] = cached_ids.size + lengths_to_offsets(token_counts[misses])[:-1]
        return np.concatenate([cached_ids.ravel(), new_ids]), starts, token_counts

    def _through_tokenizer(self, words: pa.Array) -> list[list[int]]:
        texts = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        batches = (
            texts[start : start + _WORDS_PER_CALL]
            for start in range(0, len(texts), _WORDS_PER_CALL)
        )
        encode = self._tokenizer.encode_batch_fast
        return [
            encoding.ids
            for batch in batches
            for encoding in encode(batch, add_special_tokens=False)
        ]

    def _through_model(self, plain_words: pa.Array) -> list[list[int]]:
        """Encode plain words directly with the BPE model.

        Each is a single pre-token, so the expensive normalizer and pre-tokenizer can be skipped.
        """
        joined = get_bytes_and_offsets(plain_words)[0].tobytes().decode()
        joined, prefix = (
            (joined.lower(), "")
            if self._tokenizer.normalizer
            else (joined, _BYTE_ALPHABET[ord(" ")])
        )
        mapped_words = codecs.charmap_decode(joined.encode(), "strict", _BYTE_ALPHABET)[
            0
        ].split(_BYTE_ALPHABET[ord(" ")])
        tokenize = self._tokenizer.model.tokenize
        return [
            [token.id for token in tokenize(prefix + word)] for word in mapped_words[1:]
        ]


class _WordCache:
    """A fixed-size (74 MB), direct-mapped cache of the token ids of short words.

    Each hit adds a credit to an entry, up to ``MAX_CREDIT``, and each colliding insert removes one. A new word only
    evicts an entry that has no credits left.
    """

    SLOTS, KEY_BYTES, MAX_IDS, MAX_CREDIT = 1 << 20, 24, 12, 4

    def __init__(self) -> None:
        self._keys = np.zeros((self.SLOTS, self.KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros((self.SLOTS, self.MAX_IDS), TOKEN_DTYPE)
        self._sizes = np.full(self.SLOTS, -1, np.int8)
        self._credits = np.zeros(self.SLOTS, np.int8)

    def keys_of(self, words: pa.Array) -> np.ndarray:
        """Build each word's cache key: its zero-padded bytes and its length, or all zeros if the word is too long."""
        data, offsets = get_bytes_and_offsets(words)
        lengths = np.diff(offsets)
        lengths[lengths >= self.KEY_BYTES] = 0
        padded = np.append(data, np.zeros(self.KEY_BYTES, np.uint8))
        keys = np.lib.stride_tricks.sliding_window_view(padded, self.KEY_BYTES)[
            offsets[:-1]
        ]
        keys *= np.tri(self.KEY_BYTES, k=-1, dtype=np.uint8).take(lengths, axis=0)
        keys[:, -1] = lengths
        return keys.view("<u8")

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a row of token ids for each key and the number of valid ids in it, which is -1 on a cache miss."""
        slots = self._slots(keys)
        is_miss = (
            np.bitwise_or.reduce((self._keys.take(slots, axis=0) ^ keys).T.copy()) != 0
        )
        hits = np.compress(~is_miss, slots)
        self._credits[hits] = np.minimum(self._credits[hits] + 1, self.MAX_CREDIT)
        return self._ids.take(slots, axis=0), np.where(
            is_miss, -1, self._sizes.take(slots)
        ).astype(np.int64)

    def store(
        self, keys: np.ndarray, ids: np.ndarray, token_counts: np.ndarray
    ) -> None:
        cacheable = np.flatnonzero((keys[:, -1] != 0) & (token_counts <= self.MAX_IDS))
        slots, first_indices = np.unique(
            self._slots(keys[cacheable]), return_index=True
        )
        has_credit = self._credits[slots] > 0
        self._credits[slots[has_credit]] -= 1
        slots = slots[~has_credit]
        admitted = cacheable[first_indices[~has_credit]]
        self._keys[slots], self._sizes[slots] = keys[admitted], token_counts[admitted]
        admitted_ids = ids[
            concat_ranges(
                lengths_to_offsets(token_counts)[admitted], token_counts[admitted]
            )
        ]
        self._ids.put(
            concat_ranges(slots * self.MAX_IDS, token_counts[admitted]), admitted_ids
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(keys), np.uint64)
        for key_part in keys.T:
            hashes = mix(hashes + key_part)
        return (hashes & self.SLOTS - 1).view(np.int64)


def _supports_wordwise_encoding(definition: dict[str, Any]) -> bool:
    def is_split_safe(token: dict[str, Any]) -> bool:
        depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return not depends_on_context and not set(token["content"]) & set(" \n.,")

    return (
        (definition.get("normalizer"), definition.get("pre_tokenizer"))
        in _WORDWISE_CONFIGS
        and definition["model"].get("type") == "BPE"
        and not definition["model"].get("dropout")
        and all(map(is_split_safe, definition.get("added_tokens", [])))
    )


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where the pre-tokenizer always splits, regardless of context.

    These are before a space or newline that follows a visible character, and before a comma or period that
    follows an ASCII letter. No two-byte character at or above U+00C0 is whitespace.
    """
    boundaries = np.zeros(len(data) + 1, bool)
    two_back = data[:-2]
    previous = data[1:-1]
    current = data[2:]
    after_visible = ((previous > 0x20) & (previous < 0x7F)) | (
        (two_back >= 0xC3) & (two_back <= 0xDF) & (previous >> 6 == 2)
    )
    after_letter = ((previous | 0x20) >= ord("a")) & ((previous | 0x20) <= ord("z"))
    is_whitespace = (current == ord(" ")) | (current == ord("\n"))
    is_punctuation = (current == ord(",")) | (current == ord("."))
    boundaries[2 : len(data)] = (after_visible & is_whitespace) | (
        after_letter & is_punctuation
    )
    return boundaries
