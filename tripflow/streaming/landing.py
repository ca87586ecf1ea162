"""Streaming ingestion and data quality monitoring for raw trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, isnull, least
from pyspark.sql.streaming import DataStreamWriter

from tripflow import rules
from tripflow.functions.clock import month_start
from tripflow.functions.logic import conditional_counts, sum_or_zero
from tripflow.plans.catalog import stored_table
from tripflow.sources.scratch import resolve_output_dir
from tripflow.sources.stored import StoredTable
from tripflow.streaming.inbox import Feed, live_path, stream_inputs


def land_trips(trips: DataFrame, output_dir: str) -> DataStreamWriter:
    """Append all incoming rows to ``bronze/raw_taxi_trips``, which the batch jobs read.

    Each micro-batch overwrites its own partition, so retries after a failure are idempotent.
    """
    bronze_table = stored_table(trips.sparkSession, output_dir, "raw_taxi_trips")
    bronze_table.create_if_absent(trips.schema)
    return trips.writeStream.foreachBatch(
        lambda batch_df, batch_id: bronze_table.put(f"stream-{batch_id:08}", batch_df)
    )


def _get_counters_table(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(spark, live_path(output_dir, "quality_counters"))


def monitor_quality(trips: DataFrame, output_dir: str) -> DataStreamWriter:
    """Maintain ``live/quality_counters``. It has only one row per day, so each micro-batch overwrites it in full.

    This is the only job that uses Spark's state store, which has one instance per shuffle
    partition. It performs best with a small number of shuffle partitions.
    """
    quality_checks = {
        "missing_end": isnull("trip_end_timestamp"),
        "missing_seconds": isnull("trip_seconds"),
        "missing_company": isnull("company"),
        "end_before_start": rules.ends_before_start(),
        "negative_values": least("trip_miles", "trip_seconds", "trip_total") < 0,
        "fare_anomaly_rows": rules.has_fare_anomaly(),
        "implausible_rows": rules.is_implausibly_slow(),
    }
    start_date = col("trip_start_timestamp").cast("date").alias("start_date")
    daily_counts = trips.groupBy(start_date).agg(
        count("*").alias("row_count"), *conditional_counts(quality_checks)
    )
    table = _get_counters_table(trips.sparkSession, output_dir)
    table.create_if_absent(daily_counts.schema)
    return daily_counts.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: table.replace(batch_df)
    )


def read_counters(spark: SparkSession, output_dir: str) -> DataFrame:
    return _get_counters_table(spark, output_dir).read()


def stream_trip_landing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = stream_inputs,
) -> DataFrame:
    """Stream raw trips into bronze, restart to ingest late-arriving trips, and return monthly totals."""
    resolved_dir = resolve_output_dir(spark, output_dir)
    feed(
        spark, land_trips, data_dir, ["raw_taxi_trips", "late_taxi_trips"], resolved_dir
    )
    bronze_trips = stored_table(spark, resolved_dir, "raw_taxi_trips").read()
    return bronze_trips.groupBy(
        month_start("trip_start_timestamp").alias("month_start")
    ).agg(
        count("*").alias("row_count"),
        count_distinct("unique_key").alias("distinct_keys"),
        sum_or_zero("trip_total").alias("total_amount"),
    )


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = stream_inputs,
) -> DataFrame:
    """Stream raw trips and count missing, inconsistent and anomalous values per UTC day."""
    resolved_dir = resolve_output_dir(spark, output_dir)
    feed(spark, monitor_quality, data_dir, ["raw_taxi_trips"], resolved_dir)
    return read_counters(spark, resolved_dir)
