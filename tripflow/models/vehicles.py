"""Vehicle utilization per local calendar day.

A ``taxi_id`` identifies a vehicle, which several drivers may share. More than twelve active hours in
a day exceeds the legal limit for one driver, but does not imply that any driver broke that limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tripflow import rules
from tripflow.functions.clock import (
    DAY,
    HOUR,
    add_seconds,
    clock_seconds,
    from_clock_seconds,
)
from tripflow.functions.logic import sum_or_zero
from tripflow.operators.codes import transform_with_encoded_key
from tripflow.operators.intervals import covered_seconds, depth_steps, explode_by_slice
from tripflow.operators.joins import broadcast_if_small

VEHICLE_DAY_KEY = ("taxi_id", "activity_date")


def with_interval(trips: DataFrame) -> DataFrame:
    """Add the ``start`` and ``end`` of each trip's metered interval, in wall-clock seconds.

    A trip whose end overflows the timestamp range has no exact end and gets a zero-length interval.
    """
    has_end = add_seconds("trip_start_datetime", "trip_seconds").isNotNull()
    with_start = trips.withColumn("start", clock_seconds("trip_start_datetime"))
    return with_start.withColumn(
        "end", col("start") + when(has_end, col("trip_seconds")).otherwise(0)
    )


def occupied_intervals(trips: DataFrame) -> DataFrame:
    """Return the trip intervals that count toward a vehicle's active time."""
    return with_interval(trips.filter(rules.occupies_vehicle())).filter(
        col("end") > col("start")
    )


def activity_date() -> Column:
    """Return the date of a one-day interval slice."""
    return from_clock_seconds("slice_start").cast("date").alias("activity_date")


def classify_day_or_night(daytime_hours: tuple[int, int]) -> Column:
    """Aggregate a day's depth steps to 'Day' or 'Night', whichever has more active time. Ties go to 'Day'."""
    start_hour, end_hour = daytime_hours
    active_seconds = covered_seconds()
    daytime_seconds = covered_seconds(start_hour * HOUR, end_hour * HOUR)
    return when(
        active_seconds > 0,
        when(daytime_seconds * 2 >= active_seconds, "Day").otherwise("Night"),
    )


def _seconds_to_minutes(seconds: Column) -> Column:
    return F.round(coalesce(seconds, lit(0)) / 60.0, 2)


def _to_trip_intervals(trips: DataFrame) -> DataFrame:
    """Convert trips with a ``taxi_id`` to intervals. Implausible trips get zero length, so they count but add no time."""
    intervals = with_interval(trips.filter(col("taxi_id").isNotNull()))
    end = when(col("duration_plausibility_flag"), col("start")).otherwise(col("end"))
    return intervals.withColumn("end", end)


def _explode_by_activity_date(trips: DataFrame) -> DataFrame:
    """Explode each trip into one row per ``activity_date`` whose metrics it affects."""
    slices = explode_by_slice(_to_trip_intervals(trips), DAY)
    return slices.select(*trips.columns, activity_date())


def get_affected_vehicle_days(trips: DataFrame) -> DataFrame:
    """Return the vehicle-days whose metrics depend on ``trips``."""
    return _explode_by_activity_date(trips).select(*VEHICLE_DAY_KEY).distinct()


def filter_trips_by_vehicle_days(trips: DataFrame, days: DataFrame) -> DataFrame:
    """Return trips that start on or extend into any vehicle-day in ``days``, deduplicated by key."""
    overlapping = _explode_by_activity_date(trips).join(
        days, list(VEHICLE_DAY_KEY), "left_semi"
    )
    return overlapping.select(*trips.columns).dropDuplicates(["unique_key"])


def measure_days(trips: DataFrame) -> DataFrame:
    """Compute utilization metrics for each taxi and date with active time or a trip start.

    Trip counts are attached to the intervals, so counts and active time are computed in a single pass.
    """
    is_trusted = ~col("duration_plausibility_flag")
    intervals = _to_trip_intervals(trips).select(
        "taxi_id",
        "start",
        "end",
        is_trusted.cast("long").alias("trusted"),
        (~is_trusted).cast("long").alias("excluded"),
        when(is_trusted, col("trip_miles")).alias("miles"),
        when(is_trusted, col("trip_seconds")).alias("longest"),
    )
    return transform_with_encoded_key(intervals, "taxi_id", _aggregate_daily_measures)


def _aggregate_daily_measures(intervals: DataFrame) -> DataFrame:
    measures = {"trusted": F.sum, "excluded": F.sum, "miles": F.sum, "longest": F.max}
    active_seconds = covered_seconds()
    is_active = col("depth") > 0
    elapsed_seconds = F.max(when(is_active, col("until"))) - F.min(
        when(is_active, col("at"))
    )
    capacity_class = when(
        active_seconds > rules.CAPACITY_SECONDS, rules.OVER_CAPACITY
    ).otherwise(rules.WITHIN_CAPACITY)
    return (
        depth_steps(intervals, ["taxi_id"], DAY, measures)
        .groupBy("taxi_id", "slice_start")
        .agg(
            activity_date(),
            _seconds_to_minutes(active_seconds).alias("active_minutes"),
            F.round(active_seconds / float(HOUR), 4).alias("active_hours"),
            sum_or_zero("trusted").alias("trip_count"),
            F.round(sum_or_zero("miles"), 2).alias("trip_miles"),
            _seconds_to_minutes(F.max("longest")).alias("longest_single_trip_minutes"),
            F.max("depth").alias("max_concurrent_trips"),
            sum_or_zero("excluded").alias("implausible_records_excluded"),
            _seconds_to_minutes(elapsed_seconds).alias("elapsed_first_to_last_minutes"),
            capacity_class.alias("capacity_classification"),
            classify_day_or_night(rules.DAYTIME_HOURS).alias("day_night_flag"),
        )
        .drop("slice_start")
    )


def identity_lookup(labels: DataFrame) -> DataFrame:
    """Return one label and company per taxi, choosing the company whose name sorts first."""
    first_labels = labels.groupBy("taxi_id").agg(
        F.min(struct("company", "taxi_label")).alias("chosen")
    )
    return broadcast_if_small(
        first_labels.select("taxi_id", "chosen.taxi_label", "chosen.company")
    )


def with_identity(days: DataFrame, identities: DataFrame) -> DataFrame:
    """Set ``taxi_label`` and ``company`` from an :func:`identity_lookup` result."""
    unlabeled = days.drop("taxi_label", "company")
    measure_cols = [name for name in unlabeled.columns if name != "taxi_id"]
    return unlabeled.join(identities, "taxi_id", "left").select(
        "taxi_id", "taxi_label", "company", *measure_cols
    )
