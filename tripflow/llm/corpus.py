"""Corpus readers and text helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    struct,
    translate,
    when,
)

from tripflow.sources import files
from tripflow.sources.inputs import input_path

# Words are delimited by ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MIN_SPLIT_BYTES = 4 * 1024**2


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it is too small to give each core a file split."""
    docs = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    size_bytes, *_ = files.fingerprint(spark, input_path(data_dir, "documents"))
    return (
        docs.repartition(parallelism, "doc_id")
        if size_bytes < parallelism * _MIN_SPLIT_BYTES
        else docs
    )


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name), lit(""))


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which gives the same result and is much faster."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct so their names cannot collide with intermediate columns."""
    return struct("*").alias("row")


def unpack_row_struct(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the columns packed by :func:`row_struct`, then ``extra_cols``, which replace any of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *[col("row")[name].alias(name) for name in passthrough_cols], *extra_cols
    )
