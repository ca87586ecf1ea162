"""Incrementally update cleaned trips and daily demand from a stream with duplicate and out-of-order rows.

Both jobs track the current version of each trip in a ledger. Each micro-batch looks up and
deduplicates only its own keys, and rewrites only the dates on which a current version changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tripflow.functions.logic import sum_or_zero
from tripflow.models import gold, silver
from tripflow.models.dimensions import with_holiday_flag
from tripflow.models.silver import TRIP_KEY
from tripflow.plans.catalog import Tables
from tripflow.plans.ledger import TripLedger
from tripflow.sources import files
from tripflow.sources.scratch import cached, resolve_output_dir
from tripflow.sources.stored import StoredTable, collect_distinct_dates
from tripflow.streaming.inbox import Feed, live_path, stream_inputs


def _ledger(spark: SparkSession, output_dir: str, name: str) -> TripLedger:
    trips_table = StoredTable(spark, live_path(output_dir, name), "trip_date")
    return TripLedger(trips_table, live_path(output_dir, f"{name}_ledger"))


def _merge_batch(ledger: TripLedger, batch_df: DataFrame, batch_id: int) -> DataFrame:
    """Merge a micro-batch and return its changes, which are persisted first so that a restart can replay them."""
    changes_table = StoredTable(
        ledger.trips.spark, files.join(ledger.state_dir, "last_changes")
    )
    if is_first_attempt := changes_table.record().get("batch_id") != batch_id:
        with cached(batch_df):
            changes_table.replace(ledger.changes(batch_df), batch_id=batch_id)
    ledger.apply(changes_table.read(), is_first_attempt)
    return changes_table.read()


def upsert_trips(trips: DataFrame, output_dir: str) -> DataStreamWriter:
    """Upsert silver trips into ``live/clean_trips``, omitting the label that depends on fleet-wide data."""
    ledger = _ledger(trips.sparkSession, output_dir, "clean_trips")
    ledger.create_if_absent()
    return trips.writeStream.foreachBatch(
        lambda batch_df, batch_id: _merge_batch(ledger, batch_df, batch_id)
    )


def read_clean_trips(spark: SparkSession, output_dir: str) -> DataFrame:
    return _ledger(spark, output_dir, "clean_trips").trips.read()


def _aggregate_daily_demand(clean_trips: DataFrame) -> DataFrame:
    revenue = sum_or_zero("trip_total").alias("revenue")
    return (
        gold.trusted(clean_trips).groupBy("trip_date").agg(gold.total_trips(), revenue)
    )


def _get_demand_table(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(spark, live_path(output_dir, "daily_demand"))


def track_demand(trips: DataFrame, output_dir: str) -> DataStreamWriter:
    """Maintain ``live/daily_demand``, recomputing each date on which a trusted trip is added or removed."""
    ledger = _ledger(trips.sparkSession, output_dir, "demand_trips")
    ledger.create_if_absent()
    demand_table = _get_demand_table(trips.sparkSession, output_dir)
    demand_table.create_if_absent(_aggregate_daily_demand(ledger.trips.scan(())).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dates = collect_distinct_dates(
            gold.trusted(silver.clean(_merge_batch(ledger, batch_df, batch_id))),
            "trip_date",
        )
        demand_table.replace_dates(
            _aggregate_daily_demand(ledger.trips.scan_dates(dates)), dates, "trip_date"
        )

    return trips.writeStream.foreachBatch(process_batch)


def read_demand(spark: SparkSession, output_dir: str) -> DataFrame:
    return _get_demand_table(spark, output_dir).read()


def stream_silver_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = stream_inputs,
) -> DataFrame:
    """Stream raw trips into a cleaned, deduplicated table and return its main columns."""
    resolved_dir = resolve_output_dir(spark, output_dir)
    feed(spark, upsert_trips, data_dir, ["raw_taxi_trips"], resolved_dir)
    return read_clean_trips(spark, resolved_dir).select(
        TRIP_KEY,
        "taxi_id",
        "trip_start_datetime",
        "trip_end_datetime_exact",
        "trip_date",
        "trip_seconds",
        "fare",
        "trip_total",
        "company",
        "fare_anomaly_reason",
        "duration_plausibility_reason",
    )


def stream_daily_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = stream_inputs,
) -> DataFrame:
    """Stream raw trips and aggregate daily demand for trusted trips. The final totals match the batch build.

    Holidays are flagged at read time, so correcting the holiday list does not require a replay.
    """
    resolved_dir = resolve_output_dir(spark, output_dir)
    feed(spark, track_demand, data_dir, ["raw_taxi_trips"], resolved_dir)
    return with_holiday_flag(
        read_demand(spark, resolved_dir), Tables(spark, data_dir)["silver_holidays"]
    )
