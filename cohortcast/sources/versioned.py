"""Versioned Parquet tables that stay readable during updates.

An update never modifies the files being read. It writes a new version directory, which becomes visible only
once Spark has committed it. An interrupted update therefore leaves the previous version current, and the
latest version number tells a restarted writer which updates have been applied.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from cohortcast.errors import MissingInputError
from cohortcast.operators.reshape import union_all
from cohortcast.sources import files
from cohortcast.sources.parquet import save_table

_VERSION_PATTERN = re.compile(r"version-([0-9]+)")


class VersionedTable:
    """A single-writer table stored as numbered full snapshots.

    The latest ``keep`` versions written by this instance are retained for in-flight readers.
    Versions from earlier runs are never deleted here; :meth:`superseded` lists them for a retention job.
    """

    def __init__(self, spark: SparkSession, folder: str, keep: int = 3):
        self.spark = spark
        self.folder = folder
        self._keep = keep
        self._written: list[int] = []

    def path(self, version: int) -> str:
        return files.join(self.folder, f"version-{version:010d}")

    def versions(self, after: int = -1) -> list[int]:
        """Return the committed versions greater than ``after``, in ascending order."""
        return sorted(self._newest_first(after))

    def latest(self) -> int | None:
        return next(self._newest_first(), None)

    def superseded(self) -> list[str]:
        """Return the paths of all committed versions except the latest ``keep``, including those from other runs."""
        return [self.path(version) for version in self.versions()[: -self._keep]]

    def read(self, version: int | None = None) -> DataFrame:
        version = self.latest() if version is None else version
        if version is None:
            raise MissingInputError(
                f"The table {self.folder} has no finished version yet."
            )
        return self.spark.read.parquet(self.path(version))

    def publish(self, df: DataFrame, version: int | None = None) -> None:
        """Write ``df`` as ``version``, which defaults to the next one. Committed versions are never overwritten."""
        latest = self.latest()
        next_version = 0 if latest is None else latest + 1
        version = next_version if version is None else version
        if version < next_version:
            raise ValueError(f"The table {self.folder} is already at version {latest}.")
        save_table(df, self.path(version))
        self._written.append(version)
        while len(self._written) > self._keep:
            fs, expired_path = files.resolve(
                self.spark, self.path(self._written.pop(0))
            )
            fs.delete(expired_path, True)

    def _newest_first(self, after: int = -1) -> Iterator[int]:
        matches = map(
            _VERSION_PATTERN.fullmatch, files.children(self.spark, self.folder)
        )
        versions = sorted((int(match[1]) for match in matches if match), reverse=True)
        return (
            v
            for v in versions
            if v > after and files.is_committed(self.spark, self.path(v))
        )


class UpsertTable:
    """A large merge-on-read table with one row per key, designed for frequent small upserts.

    An upsert writes only the changed rows. These are compacted into a new snapshot every ``compact_every``
    upserts, or on :meth:`compact`; until then :meth:`read` merges them with the latest snapshot.
    """

    def __init__(
        self, spark: SparkSession, folder: str, key: str, compact_every: int = 10
    ):
        self.folder = folder
        self.key = key
        self._compact_every = compact_every
        self.rows = VersionedTable(spark, files.join(folder, "rows"))
        self.changes = VersionedTable(
            spark, files.join(folder, "changes"), keep=2 * compact_every
        )

    def latest(self) -> int | None:
        version = self.rows.latest()
        return max(self._pending(version), default=version)

    def upsert(self, updates: DataFrame, version: int) -> None:
        """Apply ``updates``, inserting rows with new keys and replacing rows with existing keys."""
        if self.rows.latest() is None:
            self.rows.publish(updates, version)
            return
        self.changes.publish(updates, version)
        if len(self._pending(self.rows.latest())) >= self._compact_every:
            self.compact()

    def read(self) -> DataFrame:
        version = self.rows.latest()
        snapshot = self.rows.read(version)
        pending_versions = self._pending(version)
        if not pending_versions:
            return snapshot
        changes = union_all(
            self.changes.read(v).withColumn("_version", lit(v))
            for v in pending_versions
        )
        latest_changes = changes.groupBy(self.key).agg(
            max_by(struct(*snapshot.columns), "_version").alias("row")
        )
        changed_keys = latest_changes.select(col(self.key).alias("_replaced"))
        unchanged = snapshot.join(
            changed_keys, col(self.key).eqNullSafe(col("_replaced")), "left_anti"
        )
        return unchanged.unionByName(latest_changes.select("row.*"))

    def compact(self) -> None:
        """Merge all pending changes into a new snapshot."""
        pending_versions = self._pending(self.rows.latest())
        if pending_versions:
            self.rows.publish(self.read(), pending_versions[-1])

    def _pending(self, version: int | None) -> list[int]:
        return [] if version is None else self.changes.versions(after=version)
