"""Scratch paths and checkpoints on shared storage, so data survives executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortcast.errors import CohortcastError
from cohortcast.sources import files


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise CohortcastError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cohortcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return files.join(
        get_checkpoint_dir(spark), f"cohortcast-{label}-{uuid.uuid4().hex}"
    )


def checkpoint_df(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so its rows and partitioning stay fixed."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()
