"""Store a corpus as a single stream of token ids, in grammar-compressed shards that support random access.

A store is a directory with two Parquet tables, so Spark's commit protocol covers it on any file system:

``shards``
    One row per shard: its partition id ``part``, its ``start`` offset within that partition, ``n_tokens``,
    ``first_doc_id``, ``last_doc_id`` and the binary ``content``.
``parts``
    One row per write task: ``part`` and ``part_start``, the number of tokens in all preceding partitions. It is
    written last and marks the store as complete.

A shard's content is the magic bytes ``RPG1`` followed by seven arrays: document ids, their token counts, and the
terminals, left symbols, right symbols, expansion lengths and sequence of a :class:`~cohortcast.llm.repair.Grammar`.
Each array is serialized as a two-byte NumPy type code such as ``u2``, a 64-bit element count and the elements, all
little-endian.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from dataclasses import fields
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
)

from cohortcast.llm.arrays import binary_array, lengths_to_offsets
from cohortcast.llm.documents import texts_by_id
from cohortcast.llm.repair import Grammar, compress
from cohortcast.llm.tasks import Columns, map_partitions
from cohortcast.llm.tokenization import TOKEN_DTYPE, Encoder, broadcast_encoder
from cohortcast.sources import files
from cohortcast.sources.parquet import load_table

SHARD_TOKENS = 1 << 18
_MAGIC = b"RPG1"
_ARRAY_HEADER = struct.Struct("<2sQ")
_SHARD_SCHEMA = (
    "start long, n_tokens long, first_doc_id long, last_doc_id long, content binary"
)
# Small row groups let readers skip unneeded shards and hold only a few in memory.
_SHARD_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


class Shard(NamedTuple):
    """Consecutive complete documents and their grammar-compressed token ids."""

    doc_ids: np.ndarray
    token_counts: np.ndarray
    grammar: Grammar

    def to_bytes(self) -> bytes:
        unsigned_arrays = [
            self.token_counts,
            *(getattr(self.grammar, field.name) for field in fields(Grammar)),
        ]
        parts = [_MAGIC]
        for values, type_code in [
            (self.doc_ids, "i8"),
            *((values, _min_unsigned_dtype(values)) for values in unsigned_arrays),
        ]:
            parts += (
                _ARRAY_HEADER.pack(type_code.encode(), len(values)),
                values.astype(f"<{type_code}").tobytes(),
            )
        return b"".join(parts)

    @classmethod
    def from_bytes(cls, content: bytes) -> Shard:
        if not content.startswith(_MAGIC):
            raise ValueError("This is not a shard of token ids.")
        arrays, offset = [], len(_MAGIC)
        while offset < len(content):
            type_code, count = _ARRAY_HEADER.unpack_from(content, offset)
            arrays.append(
                np.frombuffer(
                    content,
                    f"<{type_code.decode()}",
                    count,
                    offset + _ARRAY_HEADER.size,
                )
            )
            offset += _ARRAY_HEADER.size + arrays[-1].nbytes
        doc_ids, token_counts, *grammar_arrays = arrays
        return cls(doc_ids, token_counts.astype(np.int64), Grammar(*grammar_arrays))


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Write each document's token ids, followed by ``end_id``, to a new store in ascending ``doc_id`` order.

    A shard ends with the document that brings it to at least ``shard_tokens`` tokens. Null or empty text is encoded
    as just ``end_id``. Rows with a null ``doc_id`` are dropped, and for a duplicate ``doc_id`` the greatest text is
    used. Other columns are ignored, and empty input produces an empty store. An existing store is never overwritten.
    """
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_path, end_id)

    def build_shard_rows(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        start = 0
        for shard in _build_shards(slices, encoder.value, shard_tokens):
            n_tokens = int(shard.token_counts.sum())
            yield [start], [n_tokens], shard.doc_ids[:1], shard.doc_ids[-1:], [
                shard.to_bytes()
            ]
            start += n_tokens

    sorted_docs = (
        texts_by_id(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    shards = map_partitions(sorted_docs, build_shard_rows, _SHARD_SCHEMA).withColumn(
        "part", spark_partition_id()
    )
    shards.write.options(**_SHARD_WRITE_OPTIONS).parquet(
        files.join(store_dir, "shards")
    )

    part_sizes = (
        load_table(spark, files.join(store_dir, "shards"))
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        files.join(store_dir, "parts")
    )


def read_token_store(
    spark: SparkSession,
    store_dir: str,
    first_doc_id: int = -(2**63),
    last_doc_id: int = 2**63 - 1,
) -> DataFrame:
    """Read the documents in an inclusive id range as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's offset in the token stream, and ``ids`` are little-endian unsigned 32-bit integers.
    Shards outside the range are skipped, and only the requested documents of a shard are decoded.
    """

    def decode_documents(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard_start, shard in _deserialize_shards(slices):
            lo = np.searchsorted(shard.doc_ids, first_doc_id)
            hi = np.searchsorted(shard.doc_ids, last_doc_id, "right")
            if lo < hi:
                offsets = lengths_to_offsets(shard.token_counts)[lo : hi + 1]
                ids = shard.grammar.extract(offsets[0], offsets[-1]).astype(TOKEN_DTYPE)
                ids = binary_array(ids, offsets - offsets[0])
                yield shard.doc_ids[lo:hi], shard_start + offsets[:-1], np.diff(
                    offsets
                ), ids

    overlaps = (col("last_doc_id") >= first_doc_id) & (
        col("first_doc_id") <= last_doc_id
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_partitions(
        _read_shards(spark, store_dir, overlaps), decode_documents, schema
    )


def read_token_range(
    spark: SparkSession, store_dir: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids at offsets ``[start, stop)``, as one row of ``start`` and ``ids`` per shard."""

    def decode_ranges(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard_start, shard in _deserialize_shards(slices):
            lo = max(start - shard_start, 0)
            hi = min(stop - shard_start, len(shard.grammar))
            yield [shard_start + lo], [
                shard.grammar.extract(lo, hi).astype(TOKEN_DTYPE).tobytes()
            ]

    overlaps = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(stop)
    )
    return map_partitions(
        _read_shards(spark, store_dir, overlaps),
        decode_ranges,
        "start long, ids binary",
    )


def _min_unsigned_dtype(values: np.ndarray) -> str:
    return f"u{np.min_scalar_type(int(values.max(initial=0))).itemsize}"


def _build_shards(
    slices: Iterable[pa.RecordBatch], encoder: Encoder, shard_tokens: int
) -> Iterator[Shard]:
    doc_ids = np.zeros(0, np.int64)
    token_counts = np.zeros(0, np.int64)
    ids = np.zeros(0, TOKEN_DTYPE)
    for batch in slices:
        new_ids, offsets = encoder.encode(batch["text"])
        doc_ids = np.concatenate([doc_ids, batch["doc_id"].to_numpy()])
        token_counts = np.concatenate([token_counts, np.diff(offsets)])
        ids = np.concatenate([ids, new_ids])
        while len(ids) >= shard_tokens:
            offsets = lengths_to_offsets(token_counts)
            n_docs = np.searchsorted(offsets, shard_tokens)
            yield Shard(
                doc_ids[:n_docs],
                token_counts[:n_docs],
                compress(ids[: offsets[n_docs]]),
            )
            doc_ids = doc_ids[n_docs:]
            token_counts = token_counts[n_docs:]
            ids = ids[offsets[n_docs] :]
    if len(ids):
        yield Shard(doc_ids, token_counts, compress(ids))


def _read_shards(spark: SparkSession, store_dir: str, predicate: Column) -> DataFrame:
    """Read the shards matching ``predicate``, with ``start`` converted to a global token offset."""
    # Safe to broadcast: one row per shuffle partition of the write job, regardless of corpus size.
    parts = broadcast(load_table(spark, files.join(store_dir, "parts")))
    shards = load_table(spark, files.join(store_dir, "shards")).join(parts, "part")
    return (
        shards.withColumn("start", col("part_start") + col("start"))
        .filter(predicate)
        .select("start", "content")
    )


def _deserialize_shards(
    slices: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Shard]]:
    for batch in slices:
        yield from zip(
            batch["start"].to_pylist(),
            map(Shard.from_bytes, batch["content"].to_pylist()),
        )
