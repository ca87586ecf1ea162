"""Helpers for running Python functions on executors as Arrow UDFs."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tripflow.llm.corpus import text_or_empty

# A worker holds several copies of each batch in memory: Arrow data, Python objects and results.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 1024**2


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location to the workers' ``PYTHONPATH``, in case it is not installed."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def encode_utf8(col_name: str = "text") -> Column:
    return text_or_empty(col_name).cast("binary")


def apply_row_udf(
    func: Callable[..., object], return_type: str, *input_cols: Column | str
) -> Column:
    """Apply ``func`` row by row to ``input_cols`` in an Arrow UDF. No other column leaves the JVM.

    If the session has no Arrow batch byte limit, set a default suited to text data.
    """
    spark = SparkSession.active()
    spark_type = DataType.fromDDL(return_type)
    add_package_to_worker_path(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, DEFAULT_BATCH_BYTES)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in columns))), arrow_type
        )

    # Mark the UDF nondeterministic so a filter on its result does not make Spark evaluate it twice.
    return arrow_udf(apply, spark_type).asNondeterministic()(*input_cols)
