"""Effects of holidays, weekends, weather and seasonality on daily demand.

Trips are first aggregated to one row per date, so downstream data size is bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    dayofmonth,
    dayofweek,
    explode,
    lead,
    lit,
    sequence,
    try_divide,
    when,
    year,
)

from tripflow.functions.clock import day_class, is_weekend
from tripflow.functions.logic import percent_above
from tripflow.models.dimensions import with_day_conditions, with_holiday_flag
from tripflow.operators.factors import fit_factors
from tripflow.plans.catalog import Tables

SPIKE_MONTH = 10
SPIKE_DAYS = (10, 20)


def build_demand_calendar(tables: Tables) -> DataFrame:
    """Return exactly one row per date from the first to the last trusted trip, filling gaps with zero demand."""
    date = col("trip_date")
    gap_end_date = coalesce(date_sub(lead(date).over(Window.orderBy(date)), 1), date)
    has_trips = col("day") == date
    daily_demand = (
        tables["daily_forecast_features"]
        .withColumn("last_of_gap", gap_end_date)
        .withColumn("day", explode(sequence(date, "last_of_gap")))
        .select(
            col("day").alias("trip_date"),
            *[
                coalesce(when(has_trips, col(name)), lit(0)).alias(name)
                for name in ("total_trips", "revenue")
            ],
        )
    )
    return with_day_conditions(
        daily_demand, tables["silver_weather"], tables["silver_holidays"]
    )


def _daily_averages(days: DataFrame, *group_cols: Column | str) -> DataFrame:
    return days.groupBy(year("trip_date").alias("trip_year"), *group_cols).agg(
        count("*").alias("day_count"),
        avg("total_trips").alias("avg_trips"),
        avg(coalesce("revenue", lit(0))).alias("avg_revenue"),
    )


def _percent_above_baseline(
    avg_col: str, is_baseline: Column, *partition_cols: str
) -> Column:
    """Return the percentage by which ``avg_col`` exceeds the baseline row's value in its window partition."""
    return percent_above(
        avg_col,
        F.max(when(is_baseline, col(avg_col))).over(
            Window.partitionBy(*partition_cols)
        ),
    )


def daily_demand_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily demand series that is unaffected by duplicate holiday or weather rows."""
    return build_demand_calendar(Tables(spark, data_dir))


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average daily trips and revenue on holidays and weekends with regular weekdays, per year."""
    tables = Tables(spark, data_dir)
    daily_demand = with_holiday_flag(
        tables["daily_forecast_features"], tables["silver_holidays"]
    )
    is_weekday = col("day_class") == "Weekday"
    return _daily_averages(
        daily_demand, day_class("trip_date", "is_holiday").alias("day_class")
    ).withColumns(
        {
            "trips_vs_weekday_pct": _percent_above_baseline(
                "avg_trips", is_weekday, "trip_year"
            ),
            "revenue_vs_weekday_pct": _percent_above_baseline(
                "avg_revenue", is_weekday, "trip_year"
            ),
        }
    )


def weather_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average daily demand in rain and snow with clear days, by year and weekend flag, excluding holidays."""
    daily_demand = build_demand_calendar(Tables(spark, data_dir)).filter(
        (col("total_trips") > 0) & col("weather_type").isNotNull() & ~col("is_holiday")
    )
    return _daily_averages(
        daily_demand, is_weekend("trip_date").alias("is_weekend"), "weather_type"
    ).withColumn(
        "trips_vs_clear_pct",
        _percent_above_baseline(
            "avg_trips", col("weather_type") == "Clear", "trip_year", "is_weekend"
        ),
    )


def seasonal_uplift(
    daily_totals: DataFrame, month: int, days: tuple[int, int]
) -> DataFrame:
    """Compare mean demand in the inclusive day range ``days`` with the rest of ``month``, per year."""
    in_spike = dayofmonth("trip_date").between(*days)
    spike_trips = when(in_spike, col("total_trips"))
    other_trips = when(~in_spike, col("total_trips"))
    return (
        daily_totals.filter(F.month("trip_date") == month)
        .groupBy(year("trip_date").alias("trip_year"))
        .agg(
            count(spike_trips).alias("spike_days"),
            avg(spike_trips).alias("spike_avg_trips"),
            count(other_trips).alias("other_days"),
            avg(other_trips).alias("other_avg_trips"),
            percent_above(avg(spike_trips), avg(other_trips)).alias("uplift_pct"),
        )
    )


def october_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand from 10 to 20 October with the rest of October, per year."""
    return seasonal_uplift(
        Tables(spark, data_dir)["daily_forecast_features"], SPIKE_MONTH, SPIKE_DAYS
    )


def demand_factor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily demand with a model fitted on year, month, day of week, holiday and weather factors.

    A ``demand_ratio`` far from 1 indicates an anomaly that these factors do not explain.
    """
    daily_demand = build_demand_calendar(Tables(spark, data_dir)).filter(
        col("total_trips") > 0
    )
    factors = [
        year("trip_date"),
        F.month("trip_date"),
        dayofweek("trip_date"),
        col("is_holiday"),
        col("weather_type"),
    ]
    fitted = fit_factors(daily_demand, "total_trips", factors, "expected_trips")
    ratio = try_divide("total_trips", "expected_trips").alias("demand_ratio")
    return fitted.select("trip_date", "total_trips", "expected_trips", ratio)
