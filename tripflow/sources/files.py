"""Hadoop file system utilities for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import json
import posixpath
import uuid
from typing import Any

from pyspark.sql import SparkSession

# Snappy, Spark's default Parquet codec, fails to compress IDs and other digit strings.
COMPRESSION = "zstd"

_BACKUP_SUFFIX = ".spare"


def join(directory: str, *names: str) -> str:
    return posixpath.join(str(directory), *names)


def sibling_path(path: str, name: str) -> str:
    return join(posixpath.dirname(path), name)


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    # Concatenate in the JVM, since fetching thousands of paths individually over Py4J takes seconds.
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\t")
    )
    return [posixpath.basename(path) for path in joined_paths.split("\t") if path]


def fingerprint(spark: SparkSession, path: str) -> list[int]:
    """Return the size, file count and modification time of ``path``, used to detect a replaced input."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    summary = fs.getContentSummary(hadoop_path)
    return [
        summary.getLength(),
        summary.getFileCount(),
        fs.getFileStatus(hadoop_path).getModificationTime(),
    ]


def create_temp_dir(spark: SparkSession, parent_dir: str) -> str:
    """Create a uniquely named directory under ``parent_dir`` that is deleted when the application exits."""
    path = join(parent_dir, f"tripflow-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def write_metadata(spark: SparkSession, path: str, metadata: dict) -> None:
    """Write a small JSON metadata file and a backup, so one copy stays intact if the write is interrupted."""
    for file_path in (path + _BACKUP_SUFFIX, path):
        fs, hadoop_path = _get_filesystem_and_path(spark, file_path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(json.dumps(metadata).encode())
        finally:
            stream.close()


def read_metadata(spark: SparkSession, path: str) -> dict:
    """Read a JSON metadata file, or its backup if it is corrupt. Return an empty dict if it was never written."""
    for file_path in (path, path + _BACKUP_SUFFIX):
        fs, hadoop_path = _get_filesystem_and_path(spark, file_path)
        if not fs.exists(hadoop_path):
            break
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            continue
        finally:
            stream.close()
    return {}
