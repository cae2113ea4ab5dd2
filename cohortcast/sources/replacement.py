"""Replace a directory that consumers read at a fixed path, keeping its previous contents as a backup."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession

from cohortcast.errors import CohortcastError
from cohortcast.sources import files


class StagedOverwrite:
    """Write new data to the staging path ``draft``, then :meth:`commit`. Old data is kept at ``PATH.before-TIME``.

    A commit takes two renames. If a job fails between them, creating a new instance for the path completes it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path.rstrip("/")
        self.draft = f"{self._path}.draft"
        if not files.exists(spark, self._path) and files.is_committed(
            spark, self.draft
        ):
            self._rename(self.draft, self._path)

    def commit(self) -> None:
        if not files.is_committed(self._spark, self.draft):
            raise CohortcastError(
                f"{self.draft} is incomplete, so {self._path} stays as it is."
            )
        self._rename(
            self._path,
            f"{self._path}.before-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}",
        )
        self._rename(self.draft, self._path)

    def _rename(self, source: str, target: str) -> None:
        fs, source_path = files.resolve(self._spark, source)
        if not fs.rename(source_path, files.resolve(self._spark, target)[1]):
            raise CohortcastError(f"{source} can't be renamed to {target}.")
