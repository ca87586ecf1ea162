"""Profile duplicate trip keys in the raw data, before deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    monotonically_increasing_id,
    struct,
    when,
)

from tripflow.models.silver import TRIP_KEY
from tripflow.operators.dedup import split_duplicate_candidates
from tripflow.operators.joins import broadcast_if_small
from tripflow.plans.catalog import Tables


def profile_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows with a duplicate key, ordered by key.

    Input order is the secondary sort key. This avoids skew by letting the sort spread one key's
    rows, even exact duplicates, across many tasks.
    """
    raw_trips = Tables(spark, data_dir)["raw_taxi_trips"]
    duplicate_keys = broadcast_if_small(
        raw_trips.groupBy(TRIP_KEY).count().filter(col("count") > 1).select(TRIP_KEY)
    )
    trips_with_id = raw_trips.withColumn("_arrival", monotonically_increasing_id())
    return (
        trips_with_id.join(duplicate_keys, TRIP_KEY, "left_semi")
        .orderBy(TRIP_KEY, "_arrival")
        .drop("_arrival")
    )


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct versions and the conflicting columns for each duplicate key."""
    raw_trips = Tables(spark, data_dir)["raw_taxi_trips"]
    _, duplicate_candidates = split_duplicate_candidates(raw_trips, TRIP_KEY)
    versions = duplicate_candidates.groupBy(*raw_trips.columns).count()
    # Wrap values in a struct so that min and max treat null as the lowest value instead of ignoring it.
    conflict_exprs = [
        when(F.min(struct(name)) != F.max(struct(name)), name)
        for name in raw_trips.columns
    ]
    return (
        versions.groupBy(TRIP_KEY)
        .agg(
            F.sum("count").alias("duplicate_count"),
            count("*").alias("distinct_versions"),
            concat_ws(",", *conflict_exprs).alias("differing_columns"),
        )
        .filter(col("duplicate_count") > 1)
        .orderBy(desc("duplicate_count"), TRIP_KEY)
    )
