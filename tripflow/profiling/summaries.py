"""Exact single-row profiles of the raw trips. Each profile scans only the required columns, in one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    try_divide,
    when,
)

from tripflow import rules
from tripflow.functions.logic import conditional_counts, percent_of, sum_or_zero
from tripflow.plans.catalog import Tables

MAIN_MEASURES = ("trip_seconds", "trip_miles", "fare", "tips", "trip_total")
MAIN_COLUMNS = (
    "unique_key",
    "taxi_id",
    "trip_start_timestamp",
    "trip_end_timestamp",
    *MAIN_MEASURES,
    "payment_type",
    "company",
)
ANOMALY_MEASURES = ("fare", "trip_total", "trip_miles", "trip_seconds")

# Dollar thresholds for counting high fares and totals, and for computing their share of revenue.
FARE_THRESHOLDS = (100, 500, 1000, 2000, 5000, 9000)
TOTAL_THRESHOLDS = (100, 500, 1000, 5000, 9000)
REVENUE_THRESHOLDS = (1000, 5000, 9000)

EXTREME_FARE_PER_MILE = 1000
EXTREME_FARE_PER_MINUTE = 100


def fare_per_mile() -> Column:
    return try_divide("fare", "trip_miles")


def fare_per_minute() -> Column:
    return try_divide("fare", col("trip_seconds") / 60.0)


def profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, exact distinct trip count and time range of the raw trips."""
    return Tables(spark, data_dir)["raw_taxi_trips"].agg(
        count("*").alias("total_rows"),
        count_distinct("unique_key").alias("unique_trip_ids"),
        F.min("trip_start_timestamp").alias("first_trip"),
        F.max("trip_start_timestamp").alias("last_trip"),
    )


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the eleven main columns of the raw trips."""
    null_conditions = {
        f"{name.removesuffix('_timestamp')}_nulls": isnull(name)
        for name in MAIN_COLUMNS
    }
    return Tables(spark, data_dir)["raw_taxi_trips"].agg(
        *conditional_counts(null_conditions)
    )


def profile_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and mean of the five main measures of the raw trips."""
    agg_funcs = {"min": F.min, "max": F.max, "avg": avg}
    return Tables(spark, data_dir)["raw_taxi_trips"].agg(
        *[
            func(name).alias(f"{prefix}_{name}")
            for name in MAIN_MEASURES
            for prefix, func in agg_funcs.items()
        ]
    )


def profile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zero and extreme values in the raw trips."""
    zeros = {
        f"zero_{name}": col(name) == 0
        for name in ("trip_seconds", "trip_miles", "fare", "trip_total")
    }
    extremes = {
        "trips_over_100_miles": col("trip_miles") > 100,
        "fare_over_1000": col("fare") > 1000,
        "total_over_1000": col("trip_total") > 1000,
        "trips_over_4_hours": col("trip_seconds") > 14400,
    }
    return Tables(spark, data_dir)["raw_taxi_trips"].agg(
        *conditional_counts(zeros | extremes)
    )


def profile_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidate anomalies in the raw trips and compute the share of fare revenue from high fares."""
    fare = col("fare")
    anomaly_conditions = {
        "high_fare_short_trip": rules.is_high_fare_short_trip(),
        "extreme_fare_short_distance": rules.is_extreme_fare_short_distance(),
        "extreme_fare_per_mile": (fare > 0) & (fare_per_mile() > EXTREME_FARE_PER_MILE),
        "extreme_fare_per_minute": (fare > 0)
        & (fare_per_minute() > EXTREME_FARE_PER_MINUTE),
    }
    profile_df = Tables(spark, data_dir)["raw_taxi_trips"].agg(
        count("*").alias("total_rows"),
        *conditional_counts(
            {f"null_{name}": isnull(name) for name in ANOMALY_MEASURES}
        ),
        *[
            func(name).alias(f"{func.__name__}_{name}")
            for name in ANOMALY_MEASURES
            for func in (F.min, F.max)
        ],
        *conditional_counts(
            {f"negative_{name}": col(name) < 0 for name in ANOMALY_MEASURES}
        ),
        *conditional_counts(
            {
                "zero_mile_trips": col("trip_miles") == 0,
                "zero_second_trips": col("trip_seconds") == 0,
            }
        ),
        F.max(fare_per_mile()).alias("max_fare_per_mile"),
        F.max(fare_per_minute()).alias("max_fare_per_minute"),
        *conditional_counts(
            {f"fare_ge_{threshold}": fare >= threshold for threshold in FARE_THRESHOLDS}
        ),
        *conditional_counts(
            {
                f"total_ge_{threshold}": col("trip_total") >= threshold
                for threshold in TOTAL_THRESHOLDS
            }
        ),
        *conditional_counts(anomaly_conditions),
        F.sum(fare).alias("total_fare"),
        *[
            sum_or_zero(when(fare >= threshold, fare)).alias(
                f"fare_from_ge_{threshold}"
            )
            for threshold in REVENUE_THRESHOLDS
        ],
        count_if(rules.has_fare_anomaly()).alias("unique_candidate_anomalies"),
    )
    return profile_df.select(
        "*",
        *[
            percent_of(f"fare_from_ge_{threshold}", "total_fare").alias(
                f"pct_fare_from_ge_{threshold}"
            )
            for threshold in REVENUE_THRESHOLDS
        ],
        percent_of("unique_candidate_anomalies", "total_rows").alias(
            "pct_candidate_anomalies"
        ),
    )
