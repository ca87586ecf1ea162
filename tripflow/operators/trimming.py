"""Iteratively trim outliers from each group until convergence (sigma clipping)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, greatest, lit, sqrt, when

from tripflow.operators.joins import broadcast_if_small
from tripflow.sources.scratch import materialize

# Prevents floating-point error from trimming a value that lies exactly on a bound.
TOLERANCE = 1e-9


def _weighted_moments(center: Column) -> list[Column]:
    """Aggregate weighted count, min, max, mean and standard deviation, shifted by ``center`` to preserve precision."""
    weight = col("weight")
    offset = col("value") - center
    mean_offset = F.sum(weight * offset) / F.sum(weight)
    variance = (
        F.sum(weight * offset * offset) / F.sum(weight) - mean_offset * mean_offset
    )
    is_constant = F.min("value") == F.max("value")
    return [
        F.sum(weight).alias("kept_count"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        (first(center) + mean_offset).alias("mean"),
        when(is_constant, 0.0)
        .otherwise(sqrt(greatest(variance, lit(0.0))))
        .alias("deviation"),
    ]


def trim_outliers(df: DataFrame, key: str, num_stddevs: float) -> DataFrame:
    """Iteratively drop rows whose ``value`` is more than ``num_stddevs`` standard deviations from the group mean.

    Returns one row per key with ``value_count``, ``kept_count``, ``trims`` (the number of iterations
    that dropped rows), and the final ``mean`` and population standard ``deviation``.

    The remaining values of a group always form a contiguous range, so its state fits in one row. Each
    iteration recomputes statistics from the distinct values, only for groups whose min or max is out of bounds.
    """
    value_counts = materialize(df.groupBy(key, "value").agg(count("*").alias("weight")))
    cutoff = num_stddevs * col("deviation") + TOLERANCE
    has_outliers = (
        greatest(col("mean") - col("lowest"), col("highest") - col("mean")) > cutoff
    )
    is_inlier = col("value").between(col("lowest"), col("highest")) & (
        F.abs(col("value") - col("mean")) <= cutoff
    )

    group_stats = value_counts.groupBy(key).agg(
        F.sum("weight").alias("value_count"),
        lit(0).alias("trims"),
        *_weighted_moments(lit(0.0)),
    )
    while True:
        group_stats = broadcast_if_small(group_stats)
        unconverged = group_stats.filter(has_outliers)
        if unconverged.isEmpty():
            return group_stats.drop("lowest", "highest")
        trimmed_stats = (
            value_counts.join(unconverged, key)
            .filter(is_inlier)
            .groupBy(key, "value_count", (col("trims") + 1).alias("trims"))
            .agg(*_weighted_moments(col("mean")))
        )
        group_stats = group_stats.filter(~has_outliers).unionByName(trimmed_stats)
