"""Jobs that rebuild individual warehouse tables.

Each job overwrites its table under ``output_dir`` and returns the stored rows. Upstream tables are
read from ``data_dir`` if they are stored there, and computed from the inputs otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tripflow.models import dimensions, silver
from tripflow.plans.catalog import Tables
from tripflow.quality import checks
from tripflow.sources.scratch import resolve_output_dir, staged


def _rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None, *names: str
) -> DataFrame:
    catalog = Tables(spark, data_dir, rebuild=names)
    warehouse_dir = resolve_output_dir(spark, output_dir)
    for name in names:
        catalog.publish([name], warehouse_dir)
    return catalog[names[0]]


def bronze_trips_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the source trips unchanged. Fail before writing if a column is missing or has the wrong type."""
    return _rebuild(spark, data_dir, output_dir, "raw_taxi_trips")


def deduplicated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest-starting raw row for each trip key, breaking ties deterministically."""
    return Tables(spark, data_dir)["winning_trips"]


def taxi_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a readable, numbered label for each taxi within each company it worked for."""
    return silver.number_taxis(Tables(spark, data_dir)["clean_trips"])


def silver_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the silver trips: one valid row per trip, with local time, a taxi label and anomaly flags."""
    return _rebuild(spark, data_dir, output_dir, "silver_trips")


def silver_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the typed, classified daily weather table and publish it as the weather dimension too."""
    return _rebuild(spark, data_dir, output_dir, "silver_weather", "dim_weather")


def silver_holidays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the typed, deduplicated holiday table and publish it as the holiday dimension too."""
    return _rebuild(spark, data_dir, output_dir, "silver_holidays", "dim_holiday")


def fact_taxi_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the fact table of trusted trips: those without a fare anomaly or an implausible duration."""
    return _rebuild(spark, data_dir, output_dir, "fact_taxi_trip")


def fact_daily_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate daily demand and revenue from trusted trips, with weather and holiday attributes."""
    return _rebuild(spark, data_dir, output_dir, "fact_daily_demand")


def pickup_geospatial(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate daily totals by pickup coordinates.

    The stored table also combines the coordinates in ``pickup_geography``, which is dropped to return a flat schema.
    """
    return _rebuild(spark, data_dir, output_dir, "pickup_geospatial").drop(
        "pickup_geography"
    )


def vehicle_activity_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each vehicle's active time per local day, and publish it only if it passes validation."""
    name = "vehicle_activity_day"
    catalog = Tables(spark, data_dir, rebuild=[name])
    catalog.use(name, staged(catalog[name]))
    checks.validate_table(name, catalog[name])
    catalog.publish([name], resolve_output_dir(spark, output_dir))
    return catalog[name]


def daily_operations_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate trips, revenue, driving time and distance per day."""
    return _rebuild(spark, data_dir, output_dir, "daily_operations_kpis")


def company_daily_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate trips, revenue, fares and tips per company and day."""
    return _rebuild(spark, data_dir, output_dir, "company_daily_performance")


def tip_earners_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate tips, revenue, fares and distance per taxi and day, for ranking over any date range."""
    return _rebuild(spark, data_dir, output_dir, "tip_earners_daily")


def executive_trip_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a wide trip-level table with calendar, area, weather and holiday attributes."""
    return _rebuild(spark, data_dir, output_dir, "executive_trip_table")


def holiday_weather_impact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report daily demand with weekday and weekend indicators, for comparing holidays, weekends and weather."""
    return _rebuild(spark, data_dir, output_dir, "holiday_weather_impact")


def vehicle_utilization_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build vehicle-day metrics that a dashboard can aggregate with sum, max and average."""
    return _rebuild(spark, data_dir, output_dir, "vehicle_utilization_report")


def daily_forecast_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the daily trip totals and averages used as forecasting features."""
    return _rebuild(spark, data_dir, output_dir, "daily_forecast_features")


def forecast_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine daily actuals with the latest uploaded forecast."""
    return _rebuild(spark, data_dir, output_dir, "forecast_dashboard")


def reconciled_trip_marts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the executive and pickup tables with every trip counted once, and report their daily totals.

    The weather and holiday dimensions are each aggregated to one row per date to prevent join fan-out.
    """
    marts = ("executive_trip_table", "pickup_geospatial")
    catalog = Tables(spark, data_dir, rebuild=marts)
    catalog.expect_several_passes()
    catalog.use(
        "dim_weather", dimensions.aggregate_weather_by_date(catalog["dim_weather"])
    )
    catalog.use(
        "dim_holiday", dimensions.aggregate_holidays_by_date(catalog["dim_holiday"])
    )
    catalog.publish(marts, resolve_output_dir(spark, output_dir))

    def aggregate_daily(
        name: str, trip_count: Column, revenue_column: str
    ) -> DataFrame:
        dimension_columns = (
            "weather_type",
            "is_raining",
            "is_snowing",
            "is_holiday",
            "holiday_name",
        )
        totals = {
            "row_count": count("*"),
            "total_trips": trip_count,
            "total_revenue": F.sum(revenue_column),
        }
        daily_totals = (
            catalog[name]
            .groupBy("trip_date", *dimension_columns)
            .agg(*(expr.alias(alias) for alias, expr in totals.items()))
        )
        return daily_totals.select(
            lit(name).alias("table_name"), "trip_date", *totals, *dimension_columns
        )

    return aggregate_daily(marts[0], count("*"), "trip_total").union(
        aggregate_daily(marts[1], F.sum("total_trips"), "total_revenue")
    )
