"""Vehicle totals and fleet-wide rankings over user-defined date ranges."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    struct,
    when,
    zeroifnull,
)

from tripflow.analytics.utilization import over_capacity_sort_order
from tripflow.functions.logic import any_of, sum_or_zero
from tripflow.models import reports
from tripflow.operators.numbering import with_rank
from tripflow.plans.catalog import Tables
from tripflow.sources.scratch import staged

# (start date, end date), both inclusive.
DateRange = tuple[date, date]

DEFAULT_RANGES = (
    (date(2013, 1, 1), date(2023, 12, 31)),
    (date(2022, 1, 1), date(2022, 12, 31)),
    (date(2023, 10, 1), date(2023, 12, 31)),
    (date(2023, 10, 10), date(2023, 10, 20)),
)


def _aggregate_by_range_and_taxi(
    rows: DataFrame, day: str, ranges: Sequence[DateRange], *agg_exprs: Column
) -> DataFrame:
    range_array = array(
        *(
            struct(lit(start).alias("range_start"), lit(end).alias("range_end"))
            for start, end in ranges
        )
    )
    matching_ranges = F.filter(
        array_distinct(range_array),
        lambda r: col(day).between(r.range_start, r.range_end),
    )
    return (
        rows.filter(any_of(col(day).between(*date_range) for date_range in ranges))
        .withColumn("range", explode(matching_ranges))
        .groupBy("range", "taxi_id")
        .agg(*agg_exprs)
    )


def vehicle_range_rankings(
    spark: SparkSession, data_dir: str, ranges: Sequence[DateRange] = DEFAULT_RANGES
) -> DataFrame:
    """Compute each vehicle's activity and tips per date range, with a fleet-wide rank for each.

    Ranges are inclusive and may overlap. Only vehicles with a day above twelve active hours have a
    ``capacity_rank``. Ranks have no ties and are computed without sorting a whole range in one task.
    """
    if not ranges:
        raise ValueError("give at least one range of dates")
    tables = Tables(spark, data_dir)
    hours = col("active_hours")
    is_flagged = reports.is_over_capacity()
    tables.expect_several_passes()
    activity = _aggregate_by_range_and_taxi(
        tables["vehicle_day_measures"],
        "activity_date",
        ranges,
        count("*").alias("vehicle_days"),
        count_if(is_flagged).alias("flagged_days"),
        F.sum(hours).alias("total_active_hours"),
        F.max(hours).alias("max_daily_active_hours"),
        avg(hours).alias("avg_daily_active_hours"),
        F.sum("trip_miles").alias("total_trip_miles"),
        F.sum("trip_count").alias("trip_count"),
        avg(when(is_flagged, hours)).alias("avg_flagged_day_hours"),
    )
    tips = _aggregate_by_range_and_taxi(
        tables["trusted_trips"],
        "trip_date",
        ranges,
        sum_or_zero("tips").alias("total_tips"),
    )
    totals = activity.join(tips, ["range", "taxi_id"], "left")
    totals = staged(
        totals.withColumn("total_tips", F.round(zeroifnull("total_tips"), 2))
    )
    ranked_by_tips = with_rank(
        totals, "range", [desc("total_tips"), "taxi_id"], "tips_rank"
    )
    return (
        with_rank(ranked_by_tips, "range", over_capacity_sort_order(), "capacity_rank")
        .withColumn("tips_rank", col("tips_rank").cast("int"))
        .withColumn(
            "capacity_rank",
            when(col("flagged_days") > 0, col("capacity_rank")).cast("int"),
        )
        .select("range.*", "*")
        .drop("range", "avg_flagged_day_hours")
    )
