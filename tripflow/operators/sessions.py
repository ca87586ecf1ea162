"""Sessionize timestamped records into blocks separated by inactivity gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit

from tripflow.functions.clock import add_seconds, clock_seconds


def merge_blocks(
    df: DataFrame, key: str, gap_seconds: int, count_col: str
) -> DataFrame:
    """Merge each key's rows that are less than ``gap_seconds`` apart.

    The input and output both have the columns ``key``, ``block_start``, ``block_end`` and
    ``count_col``, so stored blocks can be merged incrementally with new records.

    Records that start in the same ``gap_seconds``-wide time bucket always share a block. Pre-aggregating
    them leaves the window only a few rows per key and day, even for hot keys.
    """
    block_aggs = [
        F.min("block_start").alias("block_start"),
        F.max("block_end").alias("block_end"),
        F.sum(count_col).alias(count_col),
    ]
    buckets = df.groupBy(
        key, floor(clock_seconds("block_start") / gap_seconds).alias("_slot")
    ).agg(*block_aggs)
    window = Window.partitionBy(key).orderBy("_slot")
    max_previous_end = F.max("block_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "_after_gap",
            col("block_start") >= add_seconds(max_previous_end, lit(gap_seconds)),
        )
        .withColumn(
            "_block",
            count_if("_after_gap").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(key, "_block")
        .agg(*block_aggs)
        .drop("_block")
    )
