"""Assign row numbers within groups that may be far too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tripflow.operators.joins import (
    broadcast_if_small,
    checkpoint_and_measure,
    join_null_safe,
)
from tripflow.sources.scratch import staged


def with_row_number(
    df: DataFrame, group_col: str, *order_by: Column | str
) -> DataFrame:
    """Add ``number``, a 0-based row number within each group, ordered by partition and then by ``order_by``.

    Rows stay in their partitions; only one count per partition and group is shuffled.
    Row positions are staged first so that a task retry cannot assign different numbers.
    """
    position_cols = {
        "_block": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    staged_df = staged(
        df.sortWithinPartitions(group_col, *order_by).withColumns(position_cols)
    )
    counts = staged_df.groupBy(group_col, "_block").agg(
        count("*").alias("_rows"), F.min("_place").alias("_first")
    )
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(group_col).orderBy("_block")
    ) - col("_rows")
    offsets = counts.select(
        group_col, "_block", (preceding_rows - col("_first")).alias("_shift")
    )
    return join_null_safe(
        staged_df, broadcast_if_small(offsets), [group_col, "_block"]
    ).select(*df.columns, (col("_place") + col("_shift")).alias("number"))


def with_rank(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add ``rank_col``, each row's 1-based position in its group. ``df`` is read twice, so materialize it first.

    Range partitioning on the full sort key spreads a skewed group, and any hot value within it, across many tasks.
    """
    numbered = with_row_number(
        df.repartitionByRange(group_col, *order_by), group_col, *order_by
    )
    return numbered.select(*df.columns, (col("number") + 1).alias(rank_col))


def rank_lookup(
    lookup_df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    rank_col: str,
) -> DataFrame:
    """Rank a derived table like :func:`with_rank`, using a plain window if it is small enough to broadcast."""
    df, is_small = checkpoint_and_measure(lookup_df)
    if is_small:
        return df.withColumn(
            rank_col,
            row_number()
            .over(Window.partitionBy(group_col).orderBy(*order_by))
            .cast("long"),
        )
    return with_rank(df, group_col, order_by, rank_col)
