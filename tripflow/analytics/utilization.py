"""Vehicle utilization metrics, computed from the union of each vehicle's trip intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    min_by,
    pmod,
    struct,
    when,
    year,
    zeroifnull,
)

from tripflow import rules
from tripflow.functions.clock import DAY, HOUR, from_clock_seconds
from tripflow.functions.logic import percent_of, sum_or_zero
from tripflow.models import reports, vehicles
from tripflow.operators.codes import Transform, transform_with_encoded_key
from tripflow.operators.intervals import (
    covered_seconds,
    depth_steps,
    merge_intervals,
    merge_within_slices,
)
from tripflow.operators.ordering import rank_top_n
from tripflow.plans.catalog import Tables
from tripflow.sources.scratch import staged

TOP_VEHICLES = 100


def _transform_occupied_intervals(
    spark: SparkSession, data_dir: str, work: Transform
) -> DataFrame:
    """Apply ``work`` to the vehicles' occupied intervals. The transform receives encoded ``taxi_id`` values."""
    return transform_with_encoded_key(
        vehicles.occupied_intervals(Tables(spark, data_dir)["clean_trips"]),
        "taxi_id",
        work,
    )


def _merge_active_periods(occupied: DataFrame) -> DataFrame:
    return merge_intervals(occupied, ["taxi_id"], DAY)


def vehicle_active_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each vehicle's overlapping and adjacent trips into continuous active periods."""
    return _transform_occupied_intervals(spark, data_dir, _merge_active_periods).select(
        "taxi_id",
        from_clock_seconds("start").alias("active_start"),
        from_clock_seconds("end").alias("active_end"),
        (col("end") - col("start")).alias("active_seconds"),
        col("members").alias("trip_count"),
        col("max_depth").alias("max_concurrent_trips"),
    )


def overlap_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each vehicle's summed trip durations overstate its active time, a sign of shared meters.

    A trip overlaps another if and only if its merged interval contains more than one trip, so no
    pairwise comparison is needed.
    """
    return _transform_occupied_intervals(spark, data_dir, _overlap_inflation)


def _overlap_inflation(occupied: DataFrame) -> DataFrame:
    merged_intervals = merge_intervals(
        occupied,
        ["taxi_id"],
        DAY,
        join_touching=False,
        measures={"trip_seconds": F.sum},
    )
    return (
        merged_intervals.groupBy("taxi_id")
        .agg(
            F.sum("members").alias("trip_count"),
            F.sum("trip_seconds").alias("summed_seconds"),
            F.sum(col("end") - col("start")).alias("active_seconds"),
            sum_or_zero(when(col("members") > 1, col("members"))).alias(
                "overlapping_trips"
            ),
        )
        .withColumn(
            "inflation_pct",
            percent_of(col("summed_seconds") - col("active_seconds"), "active_seconds"),
        )
    )


def fleet_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of occupied vehicles and their peak concurrency for each local hour.

    After merging each vehicle's trips, the number of overlapping periods across the fleet equals
    the number of concurrently active vehicles.
    """
    return _transform_occupied_intervals(spark, data_dir, _hourly_load)


def _hourly_load(occupied: DataFrame) -> DataFrame:
    periods = merge_within_slices(occupied, ["taxi_id"], HOUR)
    is_first_of_hour = col("start") == F.min("start").over(
        Window.partitionBy("taxi_id", "slice_start")
    )
    fleet_periods = periods.select(
        "start", "end", is_first_of_hour.cast("long").alias("vehicles")
    )
    return (
        depth_steps(fleet_periods, [], HOUR, {"vehicles": F.sum})
        .groupBy("slice_start")
        .agg(
            from_clock_seconds("slice_start").alias("hour_start"),
            F.sum("vehicles").alias("active_vehicles"),
            F.max("depth").alias("peak_active_vehicles"),
            F.sum(col("depth") * (col("until") - col("at"))).alias("vehicle_seconds"),
        )
        .drop("slice_start")
    )


def day_night_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many vehicle-days change day/night classification when daytime is shifted one hour earlier."""
    return _transform_occupied_intervals(spark, data_dir, _flag_shares)


def _flag_shares(occupied: DataFrame) -> DataFrame:
    vehicle_days = (
        depth_steps(occupied, ["taxi_id"], DAY)
        .groupBy("taxi_id", "slice_start")
        .agg(
            vehicles.activity_date(),
            vehicles.classify_day_or_night(rules.DAYTIME_HOURS).alias("standard_flag"),
            vehicles.classify_day_or_night(rules.EARLY_DAYTIME_HOURS).alias(
                "early_flag"
            ),
        )
    )
    yearly_total = F.sum("vehicle_days").over(Window.partitionBy("activity_year"))
    return (
        vehicle_days.groupBy(
            year("activity_date").alias("activity_year"), "standard_flag", "early_flag"
        )
        .agg(count("*").alias("vehicle_days"))
        .withColumn("share_pct", percent_of("vehicle_days", yearly_total))
    )


def _busiest_windows(periods: DataFrame) -> DataFrame:
    """Return the most active 24-hour window per taxi and day, among windows that begin at a period's start.

    Periods are disjoint, so a window's active time is the total duration of the periods starting
    in it, minus any part of the last one that extends past the window's end. Each period is
    replicated to its own day and the previous day, so no partition holds more than two days.
    """
    midnight = col("start") - pmod("start", lit(DAY))
    day_window = Window.partitionBy("taxi_id", "slice_start").orderBy("start")
    preceding_frame, lookahead_frame = (
        day_window.rangeBetween(Window.unboundedPreceding, upper)
        for upper in (-1, DAY - 1)
    )
    seconds = F.sum(col("end") - col("start"))
    excess_seconds = greatest(
        F.max("end").over(lookahead_frame) - col("start") - DAY, lit(0)
    )
    return (
        periods.withColumn("slice_start", explode(array(midnight, midnight - DAY)))
        .withColumn(
            "seconds",
            seconds.over(lookahead_frame)
            - zeroifnull(seconds.over(preceding_frame))
            - excess_seconds,
        )
        .filter(col("slice_start") == midnight)
        .groupBy("taxi_id", "slice_start")
        .agg(
            F.max("seconds").alias("seconds"),
            min_by("start", struct(-col("seconds"), "start")).alias("start"),
        )
    )


def vehicle_rolling_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag vehicles active for over twelve hours in any rolling 24-hour window, including shifts spanning midnight."""
    return _transform_occupied_intervals(spark, data_dir, _rolling_peaks)


def _rolling_peaks(occupied: DataFrame) -> DataFrame:
    periods = staged(_merge_active_periods(occupied).select("taxi_id", "start", "end"))
    midnight = col("slice_start")
    calendar_day_flags = (
        depth_steps(periods, ["taxi_id"], DAY)
        .groupBy("taxi_id", midnight)
        .agg((covered_seconds() > rules.CAPACITY_SECONDS).alias("noticed"))
        .filter("noticed")
        .withColumn("slice_start", explode(array(midnight, midnight - DAY)))
        .distinct()
    )
    exceeds_capacity = col("seconds") > rules.CAPACITY_SECONDS
    return (
        _busiest_windows(periods)
        .join(calendar_day_flags, ["taxi_id", "slice_start"], "left")
        .select(
            "taxi_id",
            from_clock_seconds(midnight).cast("date").alias("window_date"),
            from_clock_seconds("start").alias("peak_window_start"),
            col("seconds").alias("peak_active_seconds"),
            exceeds_capacity.alias("exceeds_capacity"),
            (exceeds_capacity & col("noticed").isNull()).alias(
                "missed_by_calendar_days"
            ),
        )
    )


def over_capacity_sort_order() -> list[Column]:
    """Sort by flagged days, then hours, descending. The mean is rounded so that summation order cannot break ties."""
    mean_hours = F.round("avg_flagged_day_hours", 6)
    return [
        desc("flagged_days"),
        desc("max_daily_active_hours"),
        mean_hours.desc(),
        asc("taxi_id"),
    ]


def rank_by_days_over_capacity(
    vehicle_days: DataFrame, top_n: int = TOP_VEHICLES
) -> DataFrame:
    """Return the vehicles with the most days above twelve active hours in ``vehicle_days``; longer days break ties."""
    flagged_vehicles = (
        vehicle_days.filter(reports.is_over_capacity())
        .groupBy("taxi_id")
        .agg(
            count("*").alias("flagged_days"),
            F.max("active_hours").alias("max_daily_active_hours"),
            avg("active_hours").alias("avg_flagged_day_hours"),
        )
    )
    return rank_top_n(flagged_vehicles, over_capacity_sort_order(), top_n, "taxi_rank")


def top_over_capacity_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 vehicles that most often exceed twelve active hours in a day."""
    return rank_by_days_over_capacity(Tables(spark, data_dir)["vehicle_day_measures"])
