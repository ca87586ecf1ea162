"""Vehicle shift patterns: operating blocks separated by rest periods, and company history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    dayofweek,
    desc,
    greatest,
    hour,
    lit,
    posexplode,
    substring,
    when,
)

from tripflow import rules
from tripflow.analytics.utilization import TOP_VEHICLES
from tripflow.functions.clock import HOUR, seconds_between
from tripflow.functions.logic import first_matching_label
from tripflow.operators.ordering import collapse_runs, rank_top_n
from tripflow.operators.sessions import merge_blocks
from tripflow.plans.catalog import Tables


def _block_seconds() -> Column:
    return seconds_between("block_start", "block_end")


def build_operating_blocks(trips: DataFrame) -> DataFrame:
    """Sessionize each vehicle's cleaned trips, including flagged ones, into blocks separated by the legal rest period."""
    trip_intervals = trips.filter(col("taxi_id").isNotNull()).select(
        "taxi_id",
        col("trip_start_datetime").alias("block_start"),
        # When daylight saving time ends, a trip's local end time can precede its start time.
        greatest("trip_start_datetime", "trip_end_datetime").alias("block_end"),
        lit(1).alias("trip_count"),
    )
    seconds = _block_seconds()
    start_hour = hour("block_start")
    duration_conditions = {
        rules.TYPICAL_BLOCK: seconds < rules.CAPACITY_SECONDS,
        rules.EXTENDED_BLOCK: seconds <= 2 * rules.CAPACITY_SECONDS,
    }
    daytime_start, daytime_end = rules.DAYTIME_HOURS
    return merge_blocks(
        trip_intervals, "taxi_id", rules.REST_SECONDS, "trip_count"
    ).select(
        "taxi_id",
        "block_start",
        "block_end",
        (seconds / HOUR).alias("block_hours"),
        "trip_count",
        first_matching_label(duration_conditions, otherwise=rules.SHARED_BLOCK).alias(
            "block_classification"
        ),
        start_hour.alias("start_hour"),
        when(start_hour.between(daytime_start, daytime_end - 1), "Day")
        .otherwise("Night")
        .alias("day_night_flag"),
    )


def vehicle_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's operating blocks, separated by at least eight idle hours and classified by duration."""
    return build_operating_blocks(Tables(spark, data_dir)["clean_trips"])


def top_long_block_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 vehicles that most often operate twelve hours or longer without an eight-hour break."""
    long_block_seconds = when(
        _block_seconds() >= rules.CAPACITY_SECONDS, _block_seconds()
    )
    per_taxi = (
        vehicle_blocks(spark, data_dir)
        .groupBy("taxi_id")
        .agg(
            count(long_block_seconds).alias("long_blocks"),
            (F.sum(long_block_seconds) / HOUR).alias("long_block_hours"),
            (F.max(long_block_seconds) / HOUR).alias("longest_block_hours"),
            count("*").alias("total_blocks"),
        )
        .filter(col("long_blocks") > 0)
    )
    sort_order = [desc("long_blocks"), desc("long_block_hours"), "taxi_id"]
    return rank_top_n(per_taxi, sort_order, TOP_VEHICLES, "taxi_rank")


def block_changeover_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count block starts and ends in each of the week's 168 hours to validate the assumed shift changeover time."""

    def hour_of_week(timestamp_col: str) -> Column:
        return (dayofweek(timestamp_col) - 1) * 24 + hour(timestamp_col)

    block_boundaries = vehicle_blocks(spark, data_dir).select(
        posexplode(array(hour_of_week("block_start"), hour_of_week("block_end"))).alias(
            "edge", "hour"
        ),
        "block_hours",
    )
    hour_spine = spark.range(7 * 24, numPartitions=1).select(
        col("id").cast("int").alias("hour")
    )
    is_start = col("edge") == 0
    return (
        block_boundaries.unionByName(hour_spine, allowMissingColumns=True)
        .groupBy(
            (col("hour") / 24 + 1).cast("int").alias("day_of_week"),
            (col("hour") % 24).alias("hour_of_day"),
        )
        .agg(
            count_if(is_start).alias("block_starts"),
            count_if(~is_start).alias("block_ends"),
            avg(when(is_start, col("block_hours"))).alias("avg_block_hours"),
        )
    )


def taxi_company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's company history, with one row per run of consecutive trips for the same company."""
    trips = Tables(spark, data_dir)["clean_trips"]
    known_company_trips = trips.filter(
        col("taxi_id").isNotNull() & (col("company") != rules.UNKNOWN)
    )
    start = col("trip_start_timestamp")
    bucket_levels = [
        start.cast("date"),
        hour(start),
        start,
        substring("unique_key", 1, 2),
    ]
    company_runs = collapse_runs(
        known_company_trips,
        "taxi_id",
        ["trip_start_timestamp", "unique_key"],
        bucket_levels,
        "company",
    )
    return company_runs.toDF(
        "taxi_id",
        "spell_number",
        "company",
        "first_start",
        "last_start",
        "trip_count",
        "is_current",
    )
