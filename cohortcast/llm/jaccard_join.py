"""Exact Jaccard similarity self-join on word shingles, reduced to connected components.

1. Documents with identical shingle sets are deduplicated to the one with the smallest id.
2. The remaining documents are assigned to *buckets* by PartEnum signature; any two similar documents share a bucket.
3. Each candidate is compared with its *pivot*, the highest-degree document it shares a bucket with, and with a
   bounded block of other candidates with the same pivot. This takes linear time and resolves nearly every bucket.
4. Buckets that still contain unconnected documents are compared exhaustively, one pair of blocks at a time.

Comparisons run inside tasks on tiles of bounded size, and each tile emits at most one edge per document.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from cohortcast.functions.names import named
from cohortcast.llm.arrays import run_start_mask, run_offsets
from cohortcast.llm.components import connected_components
from cohortcast.llm.documents import deduplicate_by_id, texts_by_id
from cohortcast.llm.joins import shuffle_hash_join, aggregate_for_skew_join
from cohortcast.llm.partenum import PartEnum
from cohortcast.llm.shared_keys import Entries, find_duplicate_key_entries
from cohortcast.llm.shingles import ShingleSets
from cohortcast.llm.tasks import Columns, map_groups, map_batch_slices
from cohortcast.llm.workspace import Workspace, stage_result

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_DOCUMENTS = 400
# When sizing blocks, a long document takes one slot per this many shingles.
_SHINGLES_PER_SLOT = 1000
# Pivot comparisons don't benefit from large blocks, so their block size is divided by this factor.
_PIVOT_BLOCK_DIVISOR = 5
_MAX_CACHED_SETS = 200_000
_SIGNATURE_DETAILS = np.dtype([("doc_id", "i8"), ("band", "i1"), ("spare", "i4")])


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component).

    Each document is represented by its set of ``shingle_words``-word shingles, split on ASCII whitespace with A-Z
    lowercased; a shorter text is a single shingle. Two documents are connected if their Jaccard similarity is
    greater than or equal to ``threshold``. Shingles are compared by 64-bit hash, so results are exact barring hash
    collisions. The signatures are designed for thresholds of about 0.6 and above, and prune little below that.

    A null or blank text has an empty set and matches nothing. Rows with a null ``doc_id`` are dropped, and the
    lexicographically greatest text is used for duplicate ids. Other columns are ignored.
    """
    if not 0.01 <= threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be from 0.01 to 1, and a shingle needs at least one word."
        )
    with Workspace(docs.sparkSession, "jaccard") as workspace:
        exact_threshold = Fraction(threshold).limit_denominator(10_000)
        join = _SelfJoin(
            texts_by_id(docs),
            shingle_words,
            exact_threshold,
            block_documents,
            workspace,
        )
        return stage_result(join.components(), "components")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each :func:`jaccard_components` component, with all columns."""
    duplicates = (
        jaccard_components(docs, shingle_words, threshold)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return shuffle_hash_join(
        deduplicate_by_id(docs), duplicates, "doc_id", "left_anti"
    ).select(*map(named, docs.columns))


class _SelfJoin:
    """A single run of the self-join over deduplicated ``doc_id`` and ``text`` rows."""

    def __init__(
        self,
        texts: DataFrame,
        width: int,
        threshold: Fraction,
        block_documents: int,
        workspace: Workspace,
    ) -> None:
        self.texts = texts
        self.width = width
        self.threshold = threshold
        self.block_documents = block_documents
        self.workspace = workspace

    def components(self) -> DataFrame:
        stage = self.workspace.stage
        documents = self._collapse_equal_sets()
        buckets = self._buckets(documents)
        candidates = self._follow_pivots(buckets, documents)
        # This is the only step that shuffles all texts.
        texts = stage(
            shuffle_hash_join(
                self.texts, candidates.select("doc_id"), "doc_id", "left_semi"
            )
        )

        pivot_tiles = candidates.selectExpr(
            "block AS tile", "explode(array(doc_id, pivot)) AS doc_id"
        )
        roots = connected_components(self._compare(texts, pivot_tiles), self.workspace)
        unresolved = stage(self._unsettled(buckets, candidates, roots))
        if not unresolved.isEmpty():
            edges = self._compare(texts, self._cross_tiles(unresolved))
            roots = connected_components(roots.union(edges), self.workspace)

        with_roots = shuffle_hash_join(
            documents, roots.withColumnRenamed("node", "first_id"), "first_id", "left"
        )
        return with_roots.select(
            "doc_id", "n_shingles", coalesce("root", "first_id").alias("component_id")
        )

    def _collapse_equal_sets(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``first_id``, the smallest id with the same non-empty shingle set."""
        width = self.width

        def compute_digests(batch: pa.RecordBatch) -> Columns:
            sets = ShingleSets.of(batch["text"], width)
            return batch["doc_id"], sets.sizes, sets.digests()

        schema = "doc_id long, n_shingles long, digest binary"
        digests = self.workspace.stage(
            map_batch_slices(self.texts, compute_digests, schema)
        )
        groups = digests.filter("n_shingles > 0").groupBy("digest")
        duplicate_digests = groups.agg(
            F.min("doc_id").alias("first_id"), count("*").alias("n")
        ).filter("n > 1")
        joined = shuffle_hash_join(
            digests, self.workspace.stage(duplicate_digests), "digest", "left"
        )
        with_first_ids = joined.select(
            "doc_id", "n_shingles", coalesce("first_id", "doc_id").alias("first_id")
        )
        return self.workspace.stage(with_first_ids, replacing=digests)

    def _buckets(self, documents: DataFrame) -> DataFrame:
        """Return ``key``, ``doc_id`` and ``degree`` for the shared signatures that remain after prefix filtering.

        ``degree`` sums the frequencies of these signatures, and is highest for documents central to a large cluster.
        """
        width = self.width
        scheme = PartEnum(self.threshold)
        first_ids = {}

        def compute_signatures(batch: pa.RecordBatch) -> list[Entries]:
            sets = ShingleSets.of(batch["text"], width)
            doc_ids = batch["doc_id"].to_numpy()
            # Skip exact duplicates seen within this task; the anti join below removes the rest.
            if len(first_ids) > _MAX_CACHED_SETS:
                first_ids.clear()
            digests = sets.digests()
            for digest, doc_id in zip(digests, doc_ids.tolist()):
                first_ids[digest] = min(first_ids.get(digest, doc_id), doc_id)
            is_first = doc_ids == [first_ids[digest] for digest in digests]
            signatures = scheme.signatures(sets.only(is_first))
            fields = [
                doc_ids[is_first][signatures.sets],
                signatures.bands,
                signatures.spares,
            ]
            return [
                (
                    signatures.keys,
                    np.repeat(
                        np.rec.fromarrays(fields, _SIGNATURE_DETAILS), signatures.counts
                    ),
                )
            ]

        n_sets, n_shingles = documents.agg(count("*"), F.sum("n_shingles")).first()
        n_expected = scheme.expected_signatures(n_sets, n_shingles or 0)
        entries = self.workspace.stage(
            find_duplicate_key_entries(
                self.texts, compute_signatures, _SIGNATURE_DETAILS, n_expected
            )
        )
        shared = shuffle_hash_join(
            entries,
            documents.filter("doc_id != first_id").select("doc_id"),
            "doc_id",
            "left_anti",
        )

        frequency_window = Window.partitionBy("doc_id", "band").orderBy(
            desc("frequency"), "key"
        )
        buckets = (
            shared.join(
                aggregate_for_skew_join(
                    shared, "key", count("*").alias("frequency")
                ).filter("frequency > 1"),
                "key",
            )
            .repartition("doc_id")
            .withColumn("place", row_number().over(frequency_window))
            .filter("place > spare")
            .select(
                "key",
                "doc_id",
                F.sum("frequency").over(Window.partitionBy("doc_id")).alias("degree"),
            )
        )
        return self.workspace.stage(buckets, replacing=entries)

    def _follow_pivots(self, buckets: DataFrame, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``places`` (slot count), ``pivot`` and ``block`` for documents that share a bucket."""
        sort_key = struct((-col("degree")).alias("rank"), "doc_id")
        pivots = aggregate_for_skew_join(
            buckets, "key", F.min(sort_key).alias("leader"), count("*").alias("n")
        ).filter("n > 1")
        n_slots = ceil(col("n_shingles") / _SHINGLES_PER_SLOT).alias("places")
        candidates = self.workspace.stage(
            buckets.join(pivots, "key")
            .groupBy("doc_id")
            .agg(F.min("leader")["doc_id"].alias("pivot"))
            .join(documents.select("doc_id", n_slots), "doc_id")
        )
        n_blocks = _n_blocks(
            self.block_documents / _PIVOT_BLOCK_DIVISOR, lit(True)
        ).alias("n_blocks")
        with_block_counts = candidates.join(
            aggregate_for_skew_join(candidates, "pivot", n_blocks), "pivot"
        )
        block = xxhash64("pivot", pmod(xxhash64("doc_id"), "n_blocks"))
        return self.workspace.stage(
            with_block_counts.select("doc_id", "places", "pivot", block.alias("block"))
        )

    def _unsettled(
        self, buckets: DataFrame, candidates: DataFrame, roots: DataFrame
    ) -> DataFrame:
        """Return ``contest``, ``doc_id``, ``places`` and ``inside`` for buckets spanning several components and blocks.

        ``family`` is a cluster key: documents connected to their pivot are clustered by component, and the rest by
        pivot. Buckets with the same largest cluster form one comparison group, keyed by ``contest``. If that cluster
        is connected, its members are flagged as ``inside`` and don't need to be compared with each other.
        """
        component = coalesce("root", "doc_id")
        is_connected = component == coalesce("pivot_root", "pivot")
        cluster_key = xxhash64(
            is_connected, when(is_connected, component).otherwise(col("pivot"))
        )
        clustered = (
            candidates.join(roots.toDF("pivot", "pivot_root"), "pivot", "left")
            .join(roots.toDF("doc_id", "root"), "doc_id", "left")
            .withColumns(
                {
                    "component": component,
                    "connected": is_connected,
                    "family": cluster_key,
                }
            )
        )
        clustered = clustered.join(
            aggregate_for_skew_join(
                clustered, "family", count("*").alias("family_size")
            ),
            "family",
        )
        members = shuffle_hash_join(buckets, clustered, "doc_id")
        is_unresolved = (F.min("component") != F.max("component")) & (
            F.min("block") != F.max("block")
        )
        largest_cluster = F.max(struct("family_size", "family"))["family"]
        groups = aggregate_for_skew_join(
            members,
            "key",
            is_unresolved.alias("open"),
            largest_cluster.alias("contest"),
        ).filter("open")
        is_inner = col("connected") & (col("family") == col("contest"))
        return (
            members.join(groups, "key")
            .select("contest", "doc_id", "places", is_inner.alias("inside"))
            .distinct()
        )

    def _cross_tiles(self, unresolved: DataFrame) -> DataFrame:
        """Return ``tile`` and ``doc_id``, pairing each outer block with every inner and outer block in its group."""
        is_inner = col("inside")
        n_outer = col("n_outer")
        n_inner = col("n_inner")
        count_exprs = (
            _n_blocks(self.block_documents, condition)
            for condition in (~is_inner, is_inner)
        )
        block_counts = aggregate_for_skew_join(
            unresolved, "contest", *count_exprs
        ).toDF("contest", "n_outer", "n_inner")
        id_hash = xxhash64("doc_id")
        block = when(is_inner, n_outer + pmod(id_hash, n_inner)).otherwise(
            pmod(id_hash, n_outer)
        )
        paired_blocks = sequence(
            lit(0).cast("long"),
            when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1,
        )
        pairs = (
            unresolved.join(block_counts, "contest")
            .withColumn("own", block)
            .withColumn("other", explode(paired_blocks))
        )
        return pairs.selectExpr(
            "xxhash64(contest, least(own, other), greatest(own, other)) AS tile",
            "doc_id",
        )

    def _compare(self, texts: DataFrame, tiles: DataFrame) -> DataFrame:
        """Return edges that connect the similar documents within each tile."""
        width, threshold = self.width, self.threshold

        def find_edges(batch: pa.RecordBatch) -> Columns:
            sets = ShingleSets.of(batch["text"], width)
            doc_ids = batch["doc_id"].to_numpy()
            bounds = pairwise(run_offsets(run_start_mask(batch["tile"].to_numpy())))
            labels = np.concatenate(
                [
                    start + sets.between(start, end).components(threshold)
                    for start, end in bounds
                ]
            )
            min_ids = doc_ids.copy()
            np.minimum.at(min_ids, labels, doc_ids)
            is_non_root = min_ids[labels] != doc_ids
            return doc_ids[is_non_root], min_ids[labels][is_non_root]

        return map_groups(
            shuffle_hash_join(texts, tiles.distinct(), "doc_id"),
            "tile",
            find_edges,
            "node long, root long",
        )


def _n_blocks(slots_per_block: float, condition: Column) -> Column:
    """Return the number of blocks needed for the documents in a group that match ``condition``."""
    total_slots = F.sum(when(condition, col("places")).otherwise(0))
    return least(ceil(total_slots / slots_per_block), count_if(condition))
