"""Checkpointing and staging of intermediate data on shared storage, so it survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripflow.session import is_local_mode
from tripflow.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for ``checkpoint()``.

    Only a single-machine session may leave the setting out; it gets a temporary folder that ends with it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = files.create_temp_dir(spark, tempfile.gettempdir())
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_run_dir(spark: SparkSession) -> str:
    """Create a temporary directory on shared storage that is deleted when the application exits."""
    return files.create_temp_dir(spark, ensure_checkpoint_dir(spark))


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, or a temporary run directory for callers that only need the result."""
    return str(output_dir) if output_dir else create_run_dir(spark)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to avoid recomputation and return the checkpointed DataFrame."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but stage large results as Parquet for compression, pruning and size statistics."""
    path = files.join(create_run_dir(rows.sparkSession), "rows")
    rows.write.parquet(path, compression=files.COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
