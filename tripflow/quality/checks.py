"""Data quality checks that gate publishing to the gold layer."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    create_map,
    explode,
    expr,
    lit,
    map_keys,
    struct,
    to_json,
    when,
)

from tripflow.functions.logic import any_of
from tripflow.operators.dedup import split_duplicate_candidates
from tripflow.operators.joins import is_large_input
from tripflow.sources import files
from tripflow.sources.stored import StoredTable


class DataQualityError(RuntimeError):
    """Raised when a table fails a data quality check before publishing."""


@dataclass(frozen=True)
class Check:
    """A check on ``table``: no row may match the SQL predicate ``offends``, and ``unique`` must be a unique key."""

    name: str
    table: str
    offends: str | None = None
    unique: tuple[str, ...] = ()


CHECKS = (
    Check("trip_key_unique", "silver_trips", unique=("unique_key",)),
    Check("trip_key_present", "silver_trips", "unique_key IS NULL"),
    Check("trip_miles_nonnegative", "silver_trips", "trip_miles < 0"),
    Check("trip_seconds_nonnegative", "silver_trips", "trip_seconds < 0"),
    Check("trip_total_nonnegative", "silver_trips", "trip_total < 0"),
    Check(
        "trip_timestamps_valid",
        "silver_trips",
        "(trip_end_timestamp >= trip_start_timestamp) IS NOT TRUE OR trip_seconds IS NULL"
        " OR (duration_plausibility_reason IS NULL"
        " AND trip_end_timestamp - trip_start_timestamp >= INTERVAL 25 HOURS)",
    ),
    Check("weather_date_unique", "silver_weather", unique=("weather_date",)),
    Check("weather_date_present", "silver_weather", "weather_date IS NULL"),
    Check("precipitation_nonnegative", "silver_weather", "precipitation_mm < 0"),
    Check("snowfall_nonnegative", "silver_weather", "snowfall_cm < 0"),
    Check(
        "temperatures_present",
        "silver_weather",
        "(temperature_max + temperature_min + temperature_mean) IS NULL",
    ),
    Check("holiday_unique", "silver_holidays", unique=("holiday_date", "holiday_name")),
    Check("holiday_date_present", "silver_holidays", "holiday_date IS NULL"),
    Check(
        "vehicle_day_valid",
        "vehicle_activity_day",
        "active_minutes NOT BETWEEN 0 AND least(1440, elapsed_first_to_last_minutes)"
        " OR taxi_id IS NULL OR activity_date IS NULL OR capacity_classification IS NULL",
        unique=("taxi_id", "activity_date"),
    ),
)

CHECKED_TABLES = tuple(dict.fromkeys(check.table for check in CHECKS))


def get_table_checks(table_name: str) -> list[Check]:
    return [check for check in CHECKS if check.table == table_name]


def find_failing_rows(df: DataFrame, checks: Iterable[Check]) -> DataFrame:
    """Return each row once per failed row-level check, with its ``check_name``. All checks share a single scan."""
    conditions = {check.name: expr(check.offends) for check in checks if check.offends}
    failed_checks = array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )
    return df.filter(any_of(conditions.values())).select(
        explode(failed_checks).alias("check_name"), "*"
    )


def find_duplicate_values(df: DataFrame, check: Check) -> DataFrame:
    """Return the keys that fail a uniqueness check, with their ``row_count`` and ``violations``.

    Each duplicate key counts as one violation. If the check also has a predicate, violations are
    counted per row instead, excluding rows the predicate already counts. For large tables, only
    keys with a duplicate hash are shuffled and compared.
    """
    if is_large_input(df):
        _, df = split_duplicate_candidates(
            df.withColumn("_value", struct(*check.unique)), "_value"
        )
    violation_count = (
        count_if(expr(f"({check.offends}) IS NOT TRUE"))
        if check.offends
        else lit(1).cast("long")
    )
    return (
        df.groupBy(*check.unique)
        .agg(
            lit(check.name).alias("check_name"),
            F.count("*").alias("row_count"),
            violation_count.alias("violations"),
        )
        .filter(col("row_count") > 1)
    )


def _to_json_record(columns: Iterable[str]) -> Column:
    return to_json(struct(*columns), {"ignoreNullFields": "false"}).alias("record")


def find_violations(table_name: str, df: DataFrame) -> DataFrame:
    """Return all check violations for a table: ``check_name``, ``violations`` and the failing ``record`` as JSON."""
    checks = get_table_checks(table_name)
    violation_count = lit(1).cast("long").alias("violations")
    violation_dfs = [
        find_failing_rows(df, checks).select(
            "check_name", violation_count, _to_json_record(df.columns)
        )
    ]
    violation_dfs += [
        find_duplicate_values(df, check).select(
            "check_name", "violations", _to_json_record([*check.unique, "row_count"])
        )
        for check in checks
        if check.unique
    ]
    return reduce(DataFrame.union, violation_dfs)


def validate_table(table_name: str, df: DataFrame) -> None:
    """Raise :class:`DataQualityError` if ``df`` fails any check defined for ``table_name``."""
    failures = (
        find_violations(table_name, df)
        .groupBy("check_name")
        .agg(F.sum("violations"), F.min("record"))
        .collect()
    )
    if failures:
        raise DataQualityError(
            "; ".join(
                f"{name}: {count} violations, such as {example}"
                for name, count, example in failures
            )
        )


def run_and_store_checks(
    tables: Mapping[str, DataFrame], warehouse_dir: str
) -> DataFrame:
    """Run all checks on ``tables`` and write ``quality/violations`` and ``quality/results`` (one row per check).

    Existing violations and results for other tables are preserved.
    """
    violations_df = reduce(
        DataFrame.union, (find_violations(name, df) for name, df in tables.items())
    )
    spark = violations_df.sparkSession
    selected_checks = [check for check in CHECKS if check.table in tables]

    def write_quality_table(name: str, df: DataFrame) -> DataFrame:
        table = StoredTable(spark, files.join(warehouse_dir, "quality", name))
        is_selected_check = col("check_name").isin(
            [check.name for check in selected_checks]
        )
        if len(selected_checks) < len(CHECKS) and table.is_complete():
            df = df.unionByName(table.read().filter(~is_selected_check))
        return table.replace(df).read().filter(is_selected_check)

    table_by_check = create_map(
        *[
            lit(value)
            for check in selected_checks
            for value in (check.name, check.table)
        ]
    )
    zero_counts_df = spark.range(1, numPartitions=1).select(
        explode(map_keys(table_by_check)), lit(0)
    )
    results_df = (
        write_quality_table("violations", violations_df)
        .select("check_name", "violations")
        .union(zero_counts_df)
        .groupBy("check_name", table_by_check[col("check_name")].alias("checked_table"))
        .agg(
            F.sum("violations").alias("violations"),
            (F.sum("violations") == 0).alias("passed"),
        )
    )
    return write_quality_table("results", results_df)
