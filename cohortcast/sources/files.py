"""Directory listings and small JSON records on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Collection
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from cohortcast.errors import CohortcastError

_JOB_OUTPUT_PREFIXES = (
    "part-",
    "_SUCCESS",
    "_temporary",
    "__magic",
    ".spark-staging",
    ".part-",
    "._SUCCESS",
)
_TRUNCATED_FILE_ERRORS = (
    "org.apache.hadoop.fs.ChecksumException",
    "java.io.EOFException",
)


def join(directory: str, *names: str) -> str:
    return "/".join([directory.rstrip("/"), *names])


def resolve(spark: SparkSession, path: Any) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string or Java URI."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.isFile(hadoop_path)


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, join(directory, "_SUCCESS"))


def children(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def require_replaceable(
    spark: SparkSession, directory: str, allowed_names: Collection[str] = ()
) -> None:
    """Raise if ``directory`` contains anything other than Spark job output or ``allowed_names``.

    This prevents overwriting unrelated data when given the wrong path.
    """
    names = children(spark, directory)
    unexpected = [
        name
        for name in names
        if name not in allowed_names and not name.startswith(_JOB_OUTPUT_PREFIXES)
    ]
    if unexpected:
        raise CohortcastError(
            f"{directory} holds {unexpected[0]}, which no earlier run wrote; choose another location."
        )


def total_bytes(spark: SparkSession, path: Any) -> int:
    """Return the size of a file, or the recursive size of a directory, in bytes."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_file_signature(spark: SparkSession, path: str) -> list[int] | None:
    """Return the size and modification time of ``path`` for change detection, or None if it doesn't exist."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    return [
        total_bytes(spark, path),
        fs.getFileStatus(hadoop_path).getModificationTime(),
    ]


def is_small_file_scan(frame: DataFrame, max_bytes: int, max_files: int = 64) -> bool:
    """Return whether ``frame`` reads 1 to ``max_files`` files totaling at most ``max_bytes``."""
    spark = frame.sparkSession
    uris = frame.inputFiles()
    if not 0 < len(uris) <= max_files:
        return False
    as_uri = getattr(spark._jvm, "java.net.URI")
    return sum(total_bytes(spark, as_uri(uri)) for uri in uris) <= max_bytes


def input_bytes(frame: DataFrame, max_files: int = 1_024) -> int:
    """Return the total size of ``frame``'s input files, in bytes.

    With ``max_files`` or more files, extrapolate from an evenly spaced sample.
    """
    spark = frame.sparkSession
    uris = sorted(frame.inputFiles())
    sampled_uris = uris[:: len(uris) // max_files + 1]
    as_uri = getattr(spark._jvm, "java.net.URI")
    return (
        sum(total_bytes(spark, as_uri(uri)) for uri in sampled_uris)
        * len(uris)
        // max(len(sampled_uris), 1)
    )


def write_json_record(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(record, indent=1).encode())
    finally:
        stream.close()


def read_json_record(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Return the JSON object at ``path``, or None if the file is missing or truncated by an interrupted write."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except ValueError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getName() in _TRUNCATED_FILE_ERRORS:
            return None
        raise
    finally:
        stream.close()
