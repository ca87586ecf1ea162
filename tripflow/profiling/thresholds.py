"""Profiling jobs for tuning the thresholds of the duration and fare rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    try_divide,
    when,
)

from tripflow import rules
from tripflow.functions.clock import HOUR
from tripflow.functions.logic import first_matching_label, percent_of, sum_or_zero
from tripflow.operators.ordering import exact_median
from tripflow.operators.trimming import trim_outliers
from tripflow.plans.catalog import Tables
from tripflow.sources.scratch import materialize

OUTLIER_STDDEV_THRESHOLD = 3.0


def long_trip_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count long trips and implausible ones (meter left running) per duration band, with exact median miles."""
    seconds = col("trip_seconds")
    is_implausible = col("duration_plausibility_flag")
    duration_band = first_matching_label(
        {"2h_to_4h": seconds <= 4 * HOUR, "4h_to_12h": seconds <= 12 * HOUR},
        otherwise="over_12h",
    )
    miles_histogram_df = materialize(
        Tables(spark, data_dir)["clean_trips"]
        .filter(seconds >= rules.SLOW_TRIP_SECONDS)
        .groupBy(duration_band.alias("duration_band"), "trip_miles")
        .agg(
            count("*").alias("trips"),
            count_if(is_implausible).alias("implausible"),
            sum_or_zero(when(is_implausible, seconds)).alias("implausible_seconds"),
        )
    )
    band_stats_df = miles_histogram_df.groupBy("duration_band").agg(
        F.sum("trips").alias("trip_count"),
        F.sum("implausible").alias("implausible_trips"),
        percent_of(F.sum("implausible"), F.sum("trips")).alias("implausible_pct"),
        (F.sum("implausible_seconds") / HOUR).alias("implausible_hours"),
    )
    medians_df = exact_median(
        miles_histogram_df, ["duration_band"], "trip_miles", "trips"
    )
    return band_stats_df.join(
        medians_df.withColumnRenamed("median", "median_miles"), "duration_band", "left"
    )


def fare_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fare-per-mile bounds for each company by trimming outliers on a log scale until convergence."""
    fare_per_mile = try_divide("fare", "trip_miles")
    log_rates_df = (
        Tables(spark, data_dir)["raw_taxi_trips"]
        .filter(
            (col("fare") > 0) & (fare_per_mile > 0) & (fare_per_mile < float("inf"))
        )
        .select(
            coalesce("company", lit(rules.UNKNOWN)).alias("company"),
            log(fare_per_mile).alias("value"),
        )
    )
    mean = col("mean")
    margin = OUTLIER_STDDEV_THRESHOLD * col("deviation")
    return trim_outliers(log_rates_df, "company", OUTLIER_STDDEV_THRESHOLD).select(
        "company",
        "value_count",
        "kept_count",
        col("trims").alias("rounds"),
        exp(mean).alias("typical_fare_per_mile"),
        exp(mean - margin).alias("lower_bound"),
        exp(mean + margin).alias("upper_bound"),
    )
