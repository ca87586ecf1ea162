"""Compute ranks, runs and medians within groups that may be too large for a single task.

A window partitioned by the group alone would sort a skewed group in a single task. These operators
split each group into ordered *slices*, process the slices in parallel, and pass only one summary
row per slice through a window over the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    lag,
    max_by,
    min_by,
    rint,
    row_number,
    struct,
    when,
)

from tripflow.operators.joins import broadcast_if_small, join_null_safe
from tripflow.sources.scratch import staged


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column,
    weight: Column,
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``weight`` within each group, and ``group_total``.

    ``slice_by`` must be non-decreasing in ``order_by`` order.
    """
    sliced = df.withColumns({"_slice": slice_by, "_weight": weight})
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    offsets = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *keys,
            "_slice",
            (F.sum("_weight").over(group_window) - col("_weight")).alias("_offset"),
            F.sum("_weight").over(Window.partitionBy(*keys)).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        join_null_safe(
            sliced.withColumn("_within", F.sum("_weight").over(running_window)),
            offsets,
            [*keys, "_slice"],
        )
        .withColumn("running_total", col("_offset") + col("_within"))
        .drop("_slice", "_weight", "_offset", "_within")
    )


def exact_median(
    value_counts: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute each group's exact ``median`` from value frequencies. Groups with only null values are omitted."""
    non_null_counts = value_counts.filter(col(value_col).isNotNull())
    cumulative_counts = with_running_total(
        non_null_counts, keys, [value_col], rint(value_col), col(count_col)
    )
    midpoint = col("group_total") / 2
    spans_midpoint = (col("running_total") >= midpoint) & (
        col("running_total") - col(count_col) <= midpoint
    )
    return (
        cumulative_counts.filter(spans_midpoint)
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"))
    )


def with_slices(
    df: DataFrame, key: str, grains: Sequence[Column], max_rows: int
) -> DataFrame:
    """Add ``_slice`` from the first of ``grains``, splitting slices that exceed ``max_rows`` by each finer grain."""
    sliced = df.withColumn("_slice", grains[0])
    for finer_grain in grains[1:]:
        slice_counts = sliced.groupBy(key, "_slice").agg(count("*").alias("_size"))
        oversized_slices = broadcast_if_small(
            slice_counts.filter(col("_size") > max_rows)
        )
        if oversized_slices.isEmpty():
            break
        subslice = when(col("_size").isNotNull(), finer_grain).alias("part")
        sliced = sliced.join(oversized_slices, [key, "_slice"], "left")
        sliced = sliced.withColumn("_slice", struct("_slice", subslice)).drop("_size")
    return sliced


def collapse_runs(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    grains: Sequence[Column],
    value_col: str,
    max_slice_rows: int = 1_000_000,
) -> DataFrame:
    """Collapse each key's consecutive rows with the same ``value_col`` into one row per run (gaps and islands).

    Returns the key, ``run_number``, the value, the ``first`` and ``last`` values of the leading sort
    column, ``row_count`` and ``is_last``. ``grains`` are ordered from coarse to fine and, taken together,
    must be non-decreasing in ``order_by`` order. The key, grains and value must not be null.
    """
    slice_window = Window.partitionBy(key, "_slice").orderBy(*order_by)
    partial_runs = staged(
        with_slices(df, key, grains, max_slice_rows)
        .withColumn(
            "_changes", ~col(value_col).eqNullSafe(lag(value_col).over(slice_window))
        )
        .withColumn(
            "_piece",
            count_if("_changes").over(
                slice_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(key, "_slice", "_piece", value_col)
        .agg(
            F.min(order_by[0]).alias("first"),
            F.max(order_by[0]).alias("last"),
            count("*").alias("row_count"),
        )
    )
    slice_summaries = partial_runs.groupBy(key, "_slice").agg(
        F.max("_piece").alias("_pieces"),
        min_by(value_col, "_piece").alias("_opens_with"),
        max_by(value_col, "_piece").alias("_closes_with"),
    )
    group_window = Window.partitionBy(key).orderBy("_slice")
    is_continuation = col("_opens_with").eqNullSafe(
        lag("_closes_with").over(group_window)
    )
    offsets = slice_summaries.withColumn(
        "_new_runs", col("_pieces") - is_continuation.cast("long")
    ).select(
        key,
        "_slice",
        (F.sum("_new_runs").over(group_window) - col("_pieces")).alias("_offset"),
        F.sum("_new_runs").over(Window.partitionBy(key)).alias("_runs"),
    )
    return (
        partial_runs.join(offsets, [key, "_slice"])
        .withColumn("run_number", col("_offset") + col("_piece"))
        .groupBy(key, "run_number", value_col)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("row_count").alias("row_count"),
            bool_or(col("run_number") == col("_runs")).alias("is_last"),
        )
    )


def rank_top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Each task keeps its local top rows, avoiding a global sort."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )
