"""Tests that streaming jobs produce correct results with out-of-order data and after mid-batch failures."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    DAILY_PARTITION_CONF,
    create_arrow_table,
    assert_matches_table,
    assert_same_rows,
    list_data_files,
    outage_at,
    read_rows,
    run_sql,
    settings,
    make_trip,
)
from tripflow.plans import delivery, tables
from tripflow.plans.catalog import Tables, stored_table
from tripflow.sources.stored import StoredTable
from tripflow.streaming import inbox, landing, trips, vehicles

# Test case -> (streaming job, output table reader, reference SQL query for the expected result).
JOBS = {
    "silver": (trips.upsert_trips, trips.read_clean_trips, "silver_trips"),
    "demand": (trips.track_demand, trips.read_demand, "stream_daily_demand"),
    "blocks": (vehicles.track_blocks, vehicles.read_blocks, "stream_vehicle_blocks"),
    "alerts": (vehicles.raise_alerts, vehicles.read_alerts, "stream_capacity_alerts"),
    "quality": (
        landing.monitor_quality,
        landing.read_counters,
        "stream_quality_monitor",
    ),
}

# Every write a micro-batch performs, as (job, table, StoredTable method).
WRITES = [
    ("silver", "last_changes", "replace"),
    ("silver", "key_index", "append"),
    ("silver", "clean_trips", "replace_parts"),
    ("demand", "daily_demand", "replace_parts"),
    ("demand", "demand_trips", "replace_parts"),
    ("blocks", "vehicle_block_changes", "replace"),
    ("blocks", "vehicle_blocks", "replace_parts"),
    ("alerts", "vehicle_coverage", "append"),
    ("alerts", "capacity_alerts", "replace_parts"),
    ("quality", "quality_counters", "replace"),
]


def deliver_and_process(spark, job, base_dir: Path, rows: list[dict]) -> None:
    """Write the rows, if any, to a new inbox file and run the job on all available input."""
    (base_dir / "inbox").mkdir(exist_ok=True)
    if rows:
        file_index = len(list((base_dir / "inbox").iterdir()))
        pq.write_table(
            create_arrow_table("raw_taxi_trips", rows),
            base_dir / "inbox" / f"{file_index}.parquet",
        )
    inbox.start(
        job, inbox.read_inbox(spark, base_dir / "inbox"), base_dir, availableNow=True
    ).awaitTermination()


@pytest.mark.parametrize("case, name, method", WRITES)
def test_batch_retry_after_write_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch, case, name, method
):
    job, read_output, query_name = JOBS[case]
    rows = read_rows(awkward_dir, "raw_taxi_trips")
    random.Random(0).shuffle(rows)
    deliver_and_process(spark, job, tmp_path, rows[:300])
    original_write = getattr(StoredTable, method)

    def write_and_fail(table, *args, **kwargs):
        original_write(table, *args, **kwargs)
        if table.path.endswith(name):
            raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up outage"
    ):
        patch.setattr(StoredTable, method, write_and_fail)
        deliver_and_process(spark, job, tmp_path, rows[300:600])
    deliver_and_process(spark, job, tmp_path, rows[600:])

    result_df = read_output(spark, tmp_path).drop("raised_in_batch")
    assert_matches_table(
        result_df, run_sql(query_name, awkward_dir).select(result_df.columns)
    )


@pytest.mark.parametrize("case", JOBS)
def test_handles_first_batch_with_only_invalid_rows(spark, tmp_path, case):
    job, read_output, _ = JOBS[case]
    deliver_and_process(spark, job, tmp_path, [{"unique_key": "nothing else"}])
    assert read_output(spark, tmp_path).count() == (case == "quality")


def test_landing_populates_bronze_for_silver_build_and_refresh(
    spark, awkward_dir, tmp_path
):
    rows = read_rows(awkward_dir, "raw_taxi_trips")
    for batch in (rows[:300], [], rows[300:600]):
        deliver_and_process(spark, landing.land_trips, tmp_path, batch)
    tables.silver_trips(spark, tmp_path, tmp_path)
    with outage_at("raw_taxi_trips"):
        deliver_and_process(spark, landing.land_trips, tmp_path, rows[600:])
    deliver_and_process(spark, landing.land_trips, tmp_path, [])
    assert_matches_table(
        Tables(spark, tmp_path)["raw_taxi_trips"],
        create_arrow_table("raw_taxi_trips", rows),
    )
    assert len(delivery.process_pending_trips(spark, tmp_path, tmp_path)) == 1
    assert_matches_table(
        Tables(spark, tmp_path)["silver_trips"], run_sql("silver_trips", awkward_dir)
    )


def test_upsert_rewrites_only_changed_partitions(spark, tmp_path):
    with settings(spark, DAILY_PARTITION_CONF):
        deliver_and_process(
            spark,
            trips.upsert_trips,
            tmp_path,
            [make_trip(str(day), f"2023-03-{day} 08:00") for day in range(10, 30)],
        )
    files_before = list_data_files(tmp_path / "live" / "clean_trips")
    batch = [
        make_trip("12", "2023-03-12 08:00"),
        make_trip("15", "2023-03-16 08:00"),
        make_trip("20", "2023-03-19 08:00"),
    ]
    deliver_and_process(spark, trips.upsert_trips, tmp_path, batch)
    assert {
        path.parent.name[-2:]
        for path in list_data_files(tmp_path / "live" / "clean_trips") - files_before
    } == {"19", "20"}


def test_demand_row_is_removed_when_its_only_trip_changes_date(spark, tmp_path):
    for version in (
        make_trip("a", "2023-05-01 08:00"),
        make_trip("a", "2023-03-01 08:00"),
        make_trip("a", "2023-04-01 08:00"),
    ):
        deliver_and_process(spark, trips.track_demand, tmp_path, [version])
    (row,) = trips.read_demand(spark, tmp_path).collect()
    assert (str(row.trip_date), row.total_trips) == ("2023-03-01", 1)


def test_alert_is_raised_when_threshold_is_exceeded_then_updated(spark, tmp_path):
    steps = [
        (make_trip("twelve hours", "2023-03-01 00:00", 43200), []),
        (make_trip("overlaps the end", "2023-03-01 11:45", 901), [(43201, 1)]),
        (make_trip("evening", "2023-03-01 20:00", 600), [(43801, 1)]),
    ]
    for trip, expected in steps:
        deliver_and_process(spark, vehicles.raise_alerts, tmp_path, [trip])
        alerts_df = vehicles.read_alerts(spark, tmp_path)
        assert_same_rows(
            alerts_df.select("active_seconds", "raised_in_batch").collect(), expected
        )


def test_late_trip_merges_blocks_across_month_boundary(spark, tmp_path):
    deliver_and_process(
        spark,
        vehicles.track_blocks,
        tmp_path,
        [make_trip("a", "2023-03-31 14:00"), make_trip("b", "2023-04-01 04:00")],
    )
    assert vehicles.read_blocks(spark, tmp_path).count() == 2
    deliver_and_process(
        spark,
        vehicles.track_blocks,
        tmp_path,
        [make_trip("between", "2023-03-31 21:00")],
    )
    assert [
        row.record_count for row in vehicles.read_blocks(spark, tmp_path).collect()
    ] == [3]


def test_multi_file_input_is_streamed_in_place_in_micro_batches(spark, tmp_path):
    input_dir = tmp_path / "in" / "raw_taxi_trips.parquet"
    input_dir.mkdir(parents=True)
    for index in range(3):
        pq.write_table(
            create_arrow_table("raw_taxi_trips", [make_trip(str(index))]),
            input_dir / f"{index}.parquet",
        )
    with settings(spark, {inbox.BATCH_BYTES_SETTING: 1}):
        inbox.stream_inputs(
            spark,
            landing.land_trips,
            tmp_path / "in",
            ["raw_taxi_trips"],
            tmp_path / "out",
        )
    bronze = stored_table(spark, tmp_path / "out", "raw_taxi_trips")
    assert len(bronze.parts()) == bronze.read().count() == 3


def test_job_streams_inputs_once_then_continues_from_inbox(
    spark, awkward_dir, tmp_path
):
    input_count = len(read_rows(awkward_dir, "raw_taxi_trips"))
    for _ in range(2):
        counters_df = landing.stream_quality_monitor(spark, awkward_dir, tmp_path)
        assert sum(row.row_count for row in counters_df.collect()) == input_count

    (tmp_path / "inbox").mkdir()
    pq.write_table(
        create_arrow_table("raw_taxi_trips", [make_trip("in an old file")]),
        tmp_path / "inbox" / "old.parquet",
    )
    os.utime(tmp_path / "inbox" / "old.parquet", (1e9, 1e9))
    deliver_and_process(
        spark, landing.monitor_quality, tmp_path, [make_trip("in a new file")]
    )
    assert (
        sum(row.row_count for row in landing.read_counters(spark, tmp_path).collect())
        == input_count + 2
    )
