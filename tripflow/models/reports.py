"""Reporting tables for dashboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayofweek

from tripflow import rules
from tripflow.functions.clock import is_weekend, parse_leading_date, weekday_name
from tripflow.models.dimensions import with_area_name, with_weather_and_holidays
from tripflow.models.gold import total_trips, sum_measures
from tripflow.models.silver import with_taxi_labels

# Fill values for nulls in the executive dashboard.
EXECUTIVE_DEFAULTS = {
    "payment_type": rules.UNKNOWN,
    "pickup_community_area_name": rules.UNKNOWN,
    "weather_type": "Clear",
    "holiday_name": "None",
    "is_raining": False,
    "is_snowing": False,
}


def operations_by_day(trusted_trips: DataFrame) -> DataFrame:
    return trusted_trips.groupBy("trip_date").agg(
        total_trips(),
        *sum_measures("total_revenue", "total_trip_seconds", "total_trip_miles"),
    )


def companies_by_day(trusted_trips: DataFrame) -> DataFrame:
    return trusted_trips.groupBy("trip_date", "company").agg(
        total_trips(), *sum_measures("total_revenue", "total_fare", "total_tips")
    )


def taxis_by_day(trusted_trips: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate earnings by taxi and day. A taxi that worked for two companies that day has two rows."""
    earnings = (
        trusted_trips.filter(col("taxi_id").isNotNull())
        .groupBy("trip_date", "taxi_id", "company")
        .agg(
            *sum_measures(
                "total_tips", "total_revenue", "total_fare", "total_trip_miles"
            ),
            count("*").alias("trip_count"),
        )
    )
    return with_taxi_labels(earnings, labels, after="taxi_id")


def wide_trips(
    trusted_trips: DataFrame, weather: DataFrame, holidays: DataFrame, areas: DataFrame
) -> DataFrame:
    """Denormalize trusted trips with all the attributes the executive dashboard filters on."""
    trips_with_area = with_area_name(
        trusted_trips, areas, "pickup_community_area", "pickup_community_area_name"
    )
    return (
        with_weather_and_holidays(trips_with_area, weather, holidays)
        .select(
            "unique_key",
            "taxi_id",
            "trip_date",
            is_weekend("trip_date").alias("is_weekend"),
            dayofweek("trip_date").alias("day_of_week_number"),
            weekday_name("trip_date").alias("day_of_week"),
            "company",
            "payment_type",
            "pickup_community_area",
            "pickup_community_area_name",
            "dropoff_community_area",
            "weather_type",
            "is_raining",
            "is_snowing",
            "temperature_mean",
            "is_holiday",
            "holiday_name",
            "fare",
            "tips",
            "tolls",
            "extras",
            "trip_total",
            "trip_miles",
            "trip_seconds",
        )
        .fillna(EXECUTIVE_DEFAULTS)
    )


def demand_by_kind_of_day(daily_demand: DataFrame) -> DataFrame:
    return daily_demand.withColumns(
        {"is_weekend": is_weekend("trip_date"), "day_of_week": dayofweek("trip_date")}
    )


def is_over_capacity() -> Column:
    return col("capacity_classification") == rules.OVER_CAPACITY


def utilization(vehicle_days: DataFrame) -> DataFrame:
    """Report vehicle-day utilization. Active hours appear three times as the dashboard allows one aggregate per column."""
    hours_aliases = (
        "total_active_hours",
        "max_daily_active_hours",
        "avg_daily_active_hours",
    )
    return vehicle_days.select(
        "activity_date",
        "taxi_id",
        "taxi_label",
        "company",
        is_over_capacity().cast("int").alias("days_exceeding_single_driver_capacity"),
        *[col("active_hours").alias(name) for name in hours_aliases],
        col("trip_miles").alias("total_trip_miles"),
        "trip_count",
        "longest_single_trip_minutes",
        "max_concurrent_trips",
        "implausible_records_excluded",
        "capacity_classification",
        "day_night_flag",
    )


def type_predictions(prediction_runs: DataFrame) -> DataFrame:
    """Parse ``trip_date`` back to a date, since CSV does not preserve its type."""
    return prediction_runs.withColumn("trip_date", parse_leading_date("trip_date"))


def demand_beside_forecast(
    daily_demand: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Join daily actuals to the latest run's predictions. Missing dates never fall back to older runs."""
    latest_run_id = predictions.select(F.max("run_id")).scalar()
    latest_predictions = predictions.filter(col("run_id") == latest_run_id).select(
        "trip_date", "predicted_total_trips"
    )
    return daily_demand.withColumn("is_weekend", is_weekend("trip_date")).join(
        latest_predictions, "trip_date", "left"
    )
