"""Approximate statistics from mergeable sketches: a single scan, with shuffle size independent of row count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
    year,
)

from tripflow import rules
from tripflow.functions.clock import month_start
from tripflow.plans.catalog import Tables
from tripflow.profiling.summaries import (
    ANOMALY_MEASURES,
    fare_per_mile,
    fare_per_minute,
)

PERCENTILES = (50, 90, 95, 99)

# The relative rank error of each percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
SKETCH_REGISTER_BITS = 14


def _quantile_sketch(column: Column | str) -> Column:
    return percentile_approx(
        column, [percentile / 100 for percentile in PERCENTILES], QUANTILE_ACCURACY
    )


def _extract_percentiles(sketch: Column) -> list[Column]:
    return [
        sketch[index].alias(f"p{percentile}")
        for index, percentile in enumerate(PERCENTILES)
    ]


def profile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of fares, distances, durations and fare rates in the raw trips."""
    measures = {name: col(name).cast("double") for name in ANOMALY_MEASURES}
    measures |= {"fare_per_mile": fare_per_mile(), "fare_per_minute": fare_per_minute()}
    summary_structs = [
        struct(
            lit(name).alias("measure"),
            count(column).alias("value_count"),
            *_extract_percentiles(_quantile_sketch(column)),
        )
        for name, column in measures.items()
    ]
    return (
        Tables(spark, data_dir)["raw_taxi_trips"]
        .agg(array(*summary_structs).alias("rows"))
        .select(inline("rows"))
    )


def approx_company_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fare percentiles per company and UTC year to locate the source of fare outliers."""
    return (
        Tables(spark, data_dir)["raw_taxi_trips"]
        .filter(col("fare").isNotNull() & col("trip_start_timestamp").isNotNull())
        .fillna({"company": rules.UNKNOWN})
        .groupBy("company", year("trip_start_timestamp").alias("start_year"))
        .agg(
            count("*").alias("fare_count"),
            F.max("fare").alias("max_fare"),
            *_extract_percentiles(_quantile_sketch("fare")),
        )
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trip and vehicle counts per UTC month, per year and overall.

    Rows are aggregated into monthly HyperLogLog sketches, which are merged for the yearly and overall counts.
    """
    distinct_columns = {"approx_trips": "unique_key", "approx_taxis": "taxi_id"}
    monthly_sketches = (
        Tables(spark, data_dir)["raw_taxi_trips"]
        .groupBy(month_start("trip_start_timestamp").alias("month"))
        .agg(
            count("*").alias("row_count"),
            *[
                hll_sketch_agg(
                    when(isnotnull(column), xxhash64(column)), SKETCH_REGISTER_BITS
                ).alias(name)
                for name, column in distinct_columns.items()
            ],
        )
    )
    periods = array_compact(
        array(date_format("month", "yyyy-MM"), date_format("month", "yyyy"), lit("all"))
    )
    return (
        monthly_sketches.withColumn("period_label", explode(periods))
        .groupBy("period_label")
        .agg(
            F.sum("row_count").alias("row_count"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in distinct_columns
            ],
        )
    )
