"""Audit jobs that report failing, flagged and dropped rows, and their impact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from tripflow import rules
from tripflow.functions.clock import month_start
from tripflow.functions.logic import first_matching_label, sum_or_zero
from tripflow.models.silver import TRIP_KEY, DEDUP_ORDER, local_start
from tripflow.operators.dedup import flag_first_per_key
from tripflow.plans.catalog import Tables
from tripflow.quality.checks import (
    get_table_checks,
    find_failing_rows,
    find_duplicate_values,
)
from tripflow.sources import files
from tripflow.sources.scratch import resolve_output_dir
from tripflow.sources.stored import StoredTable

_TIMING_COLUMNS = ("trip_start_timestamp", "trip_end_timestamp", "trip_seconds")


def fare_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned trips with a missing or implausibly high fare, along with the reason."""
    flagged_df = Tables(spark, data_dir)["clean_trips"].filter("fare_anomaly_flag")
    return flagged_df.select(
        TRIP_KEY,
        "taxi_id",
        "trip_date",
        "fare",
        "trip_miles",
        "trip_seconds",
        "fare_anomaly_reason",
    )


def duration_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned trips with an implausible, zero or very long duration, along with the reason."""
    plausibility_cols = ("duration_plausibility_flag", "duration_plausibility_reason")
    flagged_df = Tables(spark, data_dir)["clean_trips"].filter(
        col("duration_plausibility_reason").isNotNull()
    )
    return flagged_df.select(
        TRIP_KEY,
        "taxi_id",
        "trip_date",
        "trip_seconds",
        "trip_miles",
        *plausibility_cols,
    )


def trip_check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cleaned trip and failed data quality check, for debugging a blocked build."""
    failing_df = find_failing_rows(
        Tables(spark, data_dir)["clean_trips"], get_table_checks("silver_trips")
    )
    return failing_df.select(
        "check_name", TRIP_KEY, *_TIMING_COLUMNS, "trip_miles", "trip_total"
    )


def calendar_check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather and holiday dates that fail a data quality check, with their failing row counts."""
    catalog = Tables(spark, data_dir)

    def find_failing_dates(
        table_name: str, date_col: str, holiday_name: Column
    ) -> DataFrame:
        group_cols = (
            "check_name",
            col(date_col).alias("checked_date"),
            holiday_name.alias("holiday_name"),
        )
        failing_df = (
            find_failing_rows(catalog[table_name], get_table_checks(table_name))
            .groupBy(*group_cols)
            .agg(count("*").alias("row_count"))
        )
        for check in get_table_checks(table_name):
            if check.unique:
                failing_df = failing_df.union(
                    find_duplicate_values(catalog[table_name], check).select(
                        *group_cols, "row_count"
                    )
                )
        return failing_df

    weather_violations_df = find_failing_dates(
        "silver_weather", "weather_date", lit(None).cast("string")
    )
    return weather_violations_df.union(
        find_failing_dates("silver_holidays", "holiday_date", col("holiday_name"))
    )


def find_rejected_trips(raw_trips_df: DataFrame) -> DataFrame:
    """Return the raw rows excluded from the silver layer, each with its ``reject_reason``."""
    reason = when(col("_wins"), rules.invalid_reason()).otherwise("DUPLICATE_KEY")
    flagged_df = flag_first_per_key(
        raw_trips_df, TRIP_KEY, DEDUP_ORDER, "_wins"
    ).withColumn("reject_reason", reason)
    return flagged_df.filter(col("reject_reason").isNotNull()).drop("_wins")


def rejected_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw rows dropped during cleaning to a quarantine table, with all columns and the reject reason."""
    quarantine_table = StoredTable(
        spark,
        files.join(
            resolve_output_dir(spark, output_dir), "quarantine", "raw_taxi_trips"
        ),
    )
    rejected_df = quarantine_table.replace(
        find_rejected_trips(Tables(spark, data_dir)["raw_taxi_trips"])
    ).read()
    return rejected_df.select(
        TRIP_KEY, "taxi_id", *_TIMING_COLUMNS, "trip_total", "reject_reason"
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts and revenue across raw, cleaned and trusted trips.

    Raw and deduplicated rows are counted in a single aggregation. The duplicate count is the
    difference between them, so individual duplicates never need to be identified.
    """
    catalog = Tables(spark, data_dir)
    month = month_start(local_start()).alias("month_start")
    exclusion_rules = {
        "invalid_rows": rules.invalid_reason().isNotNull(),
        "fare_anomaly_rows": rules.has_fare_anomaly(),
        "implausible_rows": rules.is_implausibly_slow(),
    }
    raw_df = catalog["raw_taxi_trips"].select(
        month, "trip_total", lit("raw_rows").alias("tally")
    )
    deduped_df = catalog["winning_trips"].select(
        month,
        "trip_total",
        first_matching_label(exclusion_rules, otherwise="trusted_rows"),
    )
    category = col("tally")
    is_raw = col("tally") == "raw_rows"
    return (
        raw_df.union(deduped_df)
        .groupBy("month_start")
        .agg(
            count_if(is_raw).alias("raw_rows"),
            (count_if(is_raw) - count_if(~is_raw)).alias("duplicate_rows"),
            *[
                count_if(category == name).alias(name)
                for name in (*exclusion_rules, "trusted_rows")
            ],
            sum_or_zero(when(is_raw, col("trip_total"))).alias("raw_revenue"),
            sum_or_zero(when(category == "trusted_rows", col("trip_total"))).alias(
                "trusted_revenue"
            ),
        )
    )


def dimension_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dates with missing weather, or with duplicate weather or holiday rows that cause join fan-out in reports."""
    catalog = Tables(spark, data_dir)

    def count_rows_per_date(
        table_name: str, date_col: str, count_col: str
    ) -> DataFrame:
        return (
            catalog[table_name]
            .groupBy(col(date_col).alias("trip_date"))
            .agg(count("*").alias(count_col))
        )

    fanout_factor = greatest("weather_rows", lit(1)) * greatest("holiday_rows", lit(1))
    return (
        catalog["daily_forecast_features"]
        .join(
            count_rows_per_date("silver_weather", "weather_date", "weather_rows"),
            "trip_date",
            "left",
        )
        .join(
            count_rows_per_date("silver_holidays", "holiday_date", "holiday_rows"),
            "trip_date",
            "left",
        )
        .fillna(0, ["weather_rows", "holiday_rows"])
        .filter((col("weather_rows") != 1) | (col("holiday_rows") > 1))
        .select(
            "trip_date",
            "weather_rows",
            "holiday_rows",
            "total_trips",
            fanout_factor.alias("copies"),
            (col("total_trips") * (fanout_factor - 1)).alias("extra_trip_rows"),
        )
    )
