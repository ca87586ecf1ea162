"""Incrementally update operating blocks and capacity alerts as trips arrive.

Both jobs keep their state in date-partitioned tables and merge each micro-batch using the same
operators as the batch jobs. Skew from a hot key, such as a taxi with a third of the rows, is
therefore no worse than in the batch jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType

from tripflow import rules
from tripflow.functions.clock import DAY, add_seconds
from tripflow.models import silver, vehicles
from tripflow.operators.changes import apply_changes, compute_signed_diff
from tripflow.operators.codes import transform_with_encoded_key
from tripflow.operators.intervals import (
    covered_seconds,
    depth_steps,
    merge_within_slices,
)
from tripflow.operators.joins import broadcast_if_small
from tripflow.operators.sessions import merge_blocks
from tripflow.sources.schemas import LONG, TEXT, build_schema
from tripflow.sources.scratch import cached, materialize, resolve_output_dir, staged
from tripflow.sources.stored import StoredTable, collect_distinct_dates
from tripflow.streaming.inbox import Feed, live_path, stream_inputs

COVERAGE_SCHEMA = build_schema(
    taxi_id=TEXT, activity_date=DateType(), start=LONG, end=LONG
)
ALERTS_SCHEMA = build_schema(
    taxi_id=TEXT, activity_date=DateType(), active_seconds=LONG, raised_in_batch=LONG
)


def _get_blocks_table(spark: SparkSession, output_dir: str) -> StoredTable:
    # Partition by end time for pruning: new trips can only merge with blocks that end near or after them.
    return StoredTable(spark, live_path(output_dir, "vehicle_blocks"), "block_end")


def compute_block_changes(blocks: StoredTable, new_records: DataFrame) -> DataFrame:
    """Return the blocks to delete (``sign`` -1) and insert (``sign`` +1) when merging ``new_records``.

    Only blocks within ``rules.REST_SECONDS`` of the time range of each taxi's new records are re-merged.
    """
    time_bounds = broadcast_if_small(
        new_records.groupBy("taxi_id").agg(
            add_seconds(F.min("block_start"), lit(-rules.REST_SECONDS)).alias(
                "reach_start"
            ),
            add_seconds(F.max("block_end"), lit(rules.REST_SECONDS)).alias("reach_end"),
        )
    )
    min_partition = min(
        blocks.parts_of(collect_distinct_dates(time_bounds, "reach_start")),
        default=None,
    )
    existing_blocks = (
        blocks.read(
            partition
            for partition in blocks.parts()
            if min_partition and partition >= min_partition
        )
        .join(time_bounds, "taxi_id")
        .filter(
            (col("block_end") >= col("reach_start"))
            & (col("block_start") <= col("reach_end"))
        )
        .select(*new_records.columns)
    )
    merged_blocks = merge_blocks(
        existing_blocks.unionByName(new_records),
        "taxi_id",
        rules.REST_SECONDS,
        "record_count",
    )
    return compute_signed_diff(existing_blocks, merged_blocks)


def track_blocks(trips: DataFrame, output_dir: str) -> DataStreamWriter:
    """Maintain ``live/vehicle_blocks``, using UTC timestamps and counting duplicate rows.

    Counts are additive, so merging a micro-batch twice would double-count it. To keep retries
    idempotent, changes are persisted before they are applied and are replayed on restart.
    """
    records = trips.filter(
        col("taxi_id").isNotNull() & ~rules.ends_before_start()
    ).select(
        "taxi_id",
        col("trip_start_timestamp").alias("block_start"),
        col("trip_end_timestamp").alias("block_end"),
        lit(1).cast("long").alias("record_count"),
    )
    blocks = _get_blocks_table(trips.sparkSession, output_dir)
    blocks.create_if_absent(records.schema)
    changes_table = StoredTable(
        trips.sparkSession, live_path(output_dir, "vehicle_block_changes")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if changes_table.record().get("batch_id") != batch_id:
            with cached(batch_df):
                changes_table.replace(
                    compute_block_changes(blocks, batch_df), batch_id=batch_id
                )
        changes = changes_table.read()
        partitions = blocks.parts_of(collect_distinct_dates(changes, "block_end"))
        blocks.replace_parts(
            apply_changes(blocks.read(partitions), changes, ["taxi_id", "block_start"]),
            partitions,
        )

    return records.writeStream.foreachBatch(process_batch)


def read_blocks(spark: SparkSession, output_dir: str) -> DataFrame:
    return _get_blocks_table(spark, output_dir).read()


def _get_alerts_table(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(spark, live_path(output_dir, "capacity_alerts"), "activity_date")


def _compute_daily_coverage(intervals: DataFrame) -> DataFrame:
    return merge_within_slices(intervals, ["taxi_id"], DAY).select(
        "taxi_id", vehicles.activity_date(), "start", "end"
    )


def _find_days_over_capacity(coverage: DataFrame, new_coverage: DataFrame) -> DataFrame:
    """Return the vehicle-days in ``new_coverage`` whose active time in ``coverage`` exceeds the capacity limit.

    The sum of interval durations is an upper bound on active time, so intervals are merged only
    for days where that sum exceeds the limit.
    """
    key_columns = list(vehicles.VEHICLE_DAY_KEY)
    daily_totals = coverage.groupBy(*key_columns).agg(
        F.sum(col("end") - col("start")).alias("seconds")
    )
    long_days = daily_totals.filter(col("seconds") > rules.CAPACITY_SECONDS).select(
        *key_columns
    )
    candidates = broadcast_if_small(
        long_days.join(
            new_coverage.select(*key_columns).distinct(), key_columns, "left_semi"
        )
    )
    return (
        depth_steps(
            coverage.join(candidates, key_columns, "left_semi"), ["taxi_id"], DAY
        )
        .groupBy("taxi_id", "slice_start")
        .agg(vehicles.activity_date(), covered_seconds().alias("active_seconds"))
        .filter(col("active_seconds") > rules.CAPACITY_SECONDS)
        .drop("slice_start")
    )


def _record_alerts(alerts: StoredTable, days: DataFrame, batch_id: int) -> None:
    partitions = alerts.parts_of(collect_distinct_dates(days, "activity_date"))
    merged_alerts = (
        alerts.read(partitions)
        .unionByName(days.withColumn("raised_in_batch", lit(batch_id)))
        .groupBy(*vehicles.VEHICLE_DAY_KEY)
        .agg(
            F.max("active_seconds").alias("active_seconds"),
            F.min("raised_in_batch").alias("raised_in_batch"),
        )
    )
    alerts.replace_parts(merged_alerts, partitions)


def raise_alerts(trips: DataFrame, output_dir: str) -> DataStreamWriter:
    """Maintain ``live/capacity_alerts``, with one row per vehicle-day exceeding twelve active hours.

    An alert is inserted by the micro-batch that first exceeds the limit (``raised_in_batch``) and
    updated by later ones. Each micro-batch appends its merged intervals and recomputes only the
    affected vehicle-days. Intervals that are appended twice are not double-counted.
    """
    intervals = vehicles.occupied_intervals(
        silver.with_local_start(trips.dropna(subset="trip_start_timestamp"))
    )
    coverage = StoredTable(
        trips.sparkSession, live_path(output_dir, "vehicle_coverage"), "activity_date"
    )
    coverage.create_if_absent(COVERAGE_SCHEMA)
    alerts = _get_alerts_table(trips.sparkSession, output_dir)
    alerts.create_if_absent(ALERTS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            new_coverage = staged(
                transform_with_encoded_key(batch_df, "taxi_id", _compute_daily_coverage)
            )
        partitions = coverage.append(new_coverage)
        _record_alerts(
            alerts,
            materialize(
                _find_days_over_capacity(coverage.read(partitions), new_coverage)
            ),
            batch_id,
        )

    return intervals.select("taxi_id", "start", "end").writeStream.foreachBatch(
        process_batch
    )


def read_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    return _get_alerts_table(spark, output_dir).read()


def stream_vehicle_blocks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = stream_inputs,
) -> DataFrame:
    """Sessionize the raw trip stream into operating blocks, merging blocks when a late trip closes the gap."""
    resolved_dir = resolve_output_dir(spark, output_dir)
    feed(spark, track_blocks, data_dir, ["raw_taxi_trips"], resolved_dir)
    return read_blocks(spark, resolved_dir)


def stream_capacity_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed = stream_inputs,
) -> DataFrame:
    """Stream raw trips and raise one alert per vehicle-day exceeding twelve active hours."""
    resolved_dir = resolve_output_dir(spark, output_dir)
    feed(spark, raise_alerts, data_dir, ["raw_taxi_trips"], resolved_dir)
    return read_alerts(spark, resolved_dir).drop("raised_in_batch")
