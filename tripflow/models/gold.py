"""Gold-layer fact tables: trusted trips, daily demand and pickups by location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tripflow.functions.clock import is_weekend
from tripflow.functions.geo import parse_point
from tripflow.models.dimensions import with_area_name, with_weather_and_holidays
from tripflow.models.silver import METER_COLUMNS

# Maps each reported total to the trip column it sums.
TOTAL_SOURCE_COLUMNS = {
    "total_revenue": "trip_total",
    "total_tips": "tips",
    "total_fare": "fare",
    "total_trip_miles": "trip_miles",
    "total_trip_seconds": "trip_seconds",
}


def sum_measures(*names: str) -> list[Column]:
    return [F.sum(TOTAL_SOURCE_COLUMNS[name]).alias(name) for name in names]


def total_trips() -> Column:
    return count("*").alias("total_trips")


def trusted(trips: DataFrame) -> DataFrame:
    """Return the cleaned trips that have neither a fare anomaly nor an implausible duration."""
    return trips.filter(~col("fare_anomaly_flag") & ~col("duration_plausibility_flag"))


def trip_fact(trusted_trips: DataFrame) -> DataFrame:
    """Select the reporting columns for each trusted trip, excluding the taxi label."""
    return trusted_trips.select(
        "unique_key",
        "taxi_id",
        "trip_date",
        *METER_COLUMNS,
        "payment_type",
        "company",
        "pickup_community_area",
        "dropoff_community_area",
    )


def daily_totals(trusted_trips: DataFrame) -> DataFrame:
    """Aggregate trip count, revenue and averages for each date that has trips."""
    return trusted_trips.groupBy("trip_date").agg(
        total_trips(),
        F.sum("trip_total").alias("revenue"),
        avg("trip_seconds").alias("avg_trip_seconds"),
        avg("trip_miles").alias("avg_trip_miles"),
        avg("fare").alias("avg_fare"),
        avg("tips").alias("avg_tip"),
    )


def daily_demand(
    trusted_trips: DataFrame, weather: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Join the daily totals to the weather and holiday dimensions."""
    return with_weather_and_holidays(daily_totals(trusted_trips), weather, holidays)


def pickup_cells(
    trips: DataFrame, weather: DataFrame, holidays: DataFrame, areas: DataFrame
) -> DataFrame:
    """Aggregate daily totals by pickup location and area, including flagged trips.

    Trips are aggregated first, so coordinates are parsed and dimensions joined only once per cell.
    """
    cells = (
        trips.filter(col("pickup_location").isNotNull())
        .groupBy("trip_date", "pickup_location", "pickup_community_area")
        .agg(total_trips(), *sum_measures(*TOTAL_SOURCE_COLUMNS))
        .withColumn("pickup_geography", parse_point("pickup_location"))
    )
    cells_with_area = with_area_name(
        cells, areas, "pickup_community_area", "pickup_community_area_name"
    )
    return (
        with_weather_and_holidays(cells_with_area, weather, holidays)
        .fillna({"is_raining": False, "is_snowing": False})
        .select(
            "trip_date",
            "pickup_geography",
            "pickup_location",
            "pickup_geography.latitude",
            "pickup_geography.longitude",
            "pickup_community_area",
            "pickup_community_area_name",
            "is_holiday",
            "holiday_name",
            is_weekend("trip_date").alias("is_weekend"),
            "weather_type",
            "is_raining",
            "is_snowing",
            "total_trips",
            *TOTAL_SOURCE_COLUMNS,
        )
    )
