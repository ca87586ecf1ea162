"""Dimension lookups for weather, holidays and area names.

These joins use no hints. The dimensions are read from files, so Spark knows their size and
broadcasts them below its broadcast threshold, falling back to a shuffle join above it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_sort,
    avg,
    bool_or,
    col,
    collect_set,
    size,
    when,
)

from tripflow.functions.logic import first_matching_label


def with_weather_and_holidays(
    rows: DataFrame, weather: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Add the weather columns, ``is_holiday`` and ``holiday_name`` by joining on ``trip_date``.

    The join fans out on dates with multiple weather or holiday rows, producing one row per
    combination. The ``dimension_match_audit`` job reports where this happens.
    """
    holiday_rows = holidays.select(
        col("holiday_date").alias("trip_date"), "is_holiday", "holiday_name"
    )
    return (
        rows.join(
            weather.withColumnRenamed("weather_date", "trip_date"), "trip_date", "left"
        )
        .join(holiday_rows, "trip_date", "left")
        .fillna({"is_holiday": False})
    )


def aggregate_weather_by_date(weather: DataFrame) -> DataFrame:
    """Aggregate weather to one row per date, using the mean temperature and the most severe conditions."""
    has_rain, has_snow = (
        bool_or(name).eqNullSafe(True) for name in ("is_raining", "is_snowing")
    )
    return weather.groupBy("weather_date").agg(
        avg("temperature_mean").alias("temperature_mean"),
        first_matching_label(
            {"Snow": has_snow, "Rain": has_rain}, otherwise="Clear"
        ).alias("weather_type"),
        has_rain.alias("is_raining"),
        has_snow.alias("is_snowing"),
    )


def aggregate_holidays_by_date(holidays: DataFrame) -> DataFrame:
    """Aggregate holidays to one row per date, concatenating the distinct names."""
    names = array_sort(collect_set("holiday_name"))
    joined_names = when(size(names) > 0, array_join(names, " | "))
    return holidays.groupBy("holiday_date", "is_holiday").agg(
        joined_names.alias("holiday_name")
    )


def with_day_conditions(
    rows: DataFrame, weather: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Add ``temperature_mean``, ``weather_type``, ``is_holiday`` and ``holiday_names`` without join fan-out."""
    daily_weather = aggregate_weather_by_date(weather).drop("is_raining", "is_snowing")
    enriched = with_weather_and_holidays(
        rows, daily_weather, aggregate_holidays_by_date(holidays)
    )
    return enriched.withColumnRenamed("holiday_name", "holiday_names")


def with_holiday_flag(rows: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``is_holiday`` for each row's ``trip_date`` without join fan-out."""
    holiday_dates = holidays.select(
        col("holiday_date").alias("trip_date"), "is_holiday"
    ).distinct()
    return rows.join(holiday_dates, "trip_date", "left").fillna({"is_holiday": False})


def with_area_name(
    rows: DataFrame, areas: DataFrame, area_id_col: str, output_col: str
) -> DataFrame:
    """Add the area name for ``area_id_col`` as ``output_col``, or null if there is no match."""
    area_names = areas.select(
        col("community_area_id").alias("_area"),
        col("community_area_name").alias(output_col),
    )
    return rows.join(area_names, col(area_id_col) == col("_area"), "left").drop("_area")
