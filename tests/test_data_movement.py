"""Large tables avoid unnecessary shuffles, sorts and broadcasts. These tests force large-table plans on small data."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, sha1, spark_partition_id

from tests.support import (
    assert_matches_table,
    list_data_files,
    get_executed_plan,
    create_input_df,
    read_rows,
    run_sql,
    settings,
    make_trip,
    write_inputs,
)
from tripflow.jobs import JOBS
from tripflow.operators import changes, codes, intervals, joins
from tripflow.plans import ledger
from tripflow.plans.catalog import Tables, stored_table
from tripflow.quality import checks
from tripflow.sources.stored import StoredTable
from tripflow.streaming import inbox, vehicles


@pytest.fixture(autouse=True)
def everything_is_bulky(spark) -> Iterator[None]:
    with settings(
        spark,
        {
            joins.LARGE_INPUT_THRESHOLD_SETTING: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        yield


def get_plan_step_columns(
    df: DataFrame, node_name: str = "Exchange"
) -> list[dict[str, str]]:
    """Return the output column names and types of each ``node_name`` plan node (shuffles by default)."""

    def walk(node) -> Iterator[dict[str, str]]:
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.initialPlan()
        if node.nodeName() == node_name:
            yield {
                field.name(): field.dataType().simpleString()
                for field in node.schema().fields()
            }
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i))

    return list(walk(df._jdf.queryExecution().executedPlan()))


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        count = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return count + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def written(monkeypatch) -> dict[str, DataFrame]:
    """Capture the last DataFrame written to each directory, planning it before the write modifies that directory."""
    last_writes = {}
    original_parquet = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str, **options: object) -> None:
        writer._df._jdf.queryExecution().executedPlan()
        last_writes[Path(path).name] = writer._df
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return last_writes


def spy_on_input_rows(monkeypatch, module, func_name: str) -> list[list]:
    """Patch a module's function and return a list that records the input rows of each subsequent call."""
    calls, original = [], getattr(module, func_name)
    monkeypatch.setattr(
        module,
        func_name,
        lambda df, *args: calls.append(df.collect()) or original(df, *args),
    )
    return calls


def create_ledger(spark, base_dir: Path) -> ledger.TripLedger:
    trip_ledger = ledger.TripLedger(
        StoredTable(spark, str(base_dir / "trips"), "trip_date"),
        str(base_dir / "state"),
    )
    trip_ledger.create_if_absent()
    return trip_ledger


def merge_into_ledger(trip_ledger: ledger.TripLedger, rows: list[dict]) -> DataFrame:
    pending = StoredTable(trip_ledger.trips.spark, f"{trip_ledger.state_dir}/pending")
    changes_df = pending.replace(
        trip_ledger.changes(
            create_input_df(trip_ledger.trips.spark, "raw_taxi_trips", rows)
        )
    ).read()
    trip_ledger.apply(changes_df, first_try=True)
    return changes_df


def in_two_mixed_batches(
    spark, job, data_dir: str, names: list[str], output_dir: str
) -> None:
    rows = read_rows(data_dir, names[0])
    random.Random(0).shuffle(rows)
    for batch_id in range(2):
        create_input_df(spark, names[0], rows[batch_id::2]).coalesce(1).write.parquet(
            f"{output_dir}/inbox/{batch_id}"
        )
        stream_df = inbox.read_inbox(spark, f"{output_dir}/inbox")
        inbox.start(job, stream_df, output_dir, availableNow=True).awaitTermination()


def test_ledger_ranks_only_keys_with_multiple_versions(spark, tmp_path, monkeypatch):
    trip_ledger = create_ledger(spark, tmp_path)
    merge_into_ledger(trip_ledger, [make_trip("old"), make_trip("moved")])
    ranked_inputs = spy_on_input_rows(monkeypatch, ledger, "first_per_key")
    batch = [
        make_trip("moved", "2023-02-01 08:00"),
        make_trip("new"),
        make_trip("twice"),
        make_trip("twice"),
    ]
    changes_df = trip_ledger.changes(
        create_input_df(spark, "raw_taxi_trips", batch)
    ).select("unique_key", "sign")
    assert sorted(changes_df.collect()) == [
        ("moved", -1),
        ("moved", 1),
        ("new", 1),
        ("twice", 1),
    ]
    assert {row.unique_key for rows in ranked_inputs for row in rows} == {
        "moved",
        "twice",
    }


def test_streaming_demand_is_exact_for_large_batches(spark, awkward_dir):
    demand_df = JOBS["stream_daily_demand"](
        spark, awkward_dir, feed=in_two_mixed_batches
    )
    assert_matches_table(demand_df, run_sql("stream_daily_demand", awkward_dir))


@pytest.mark.parametrize("collide", [False, True])
def test_dictionary_encoding_round_trips_values(spark, monkeypatch, collide):
    values = [
        ("a", None, 0.0),
        ("a", None, -0.0),
        (None, "a", 0.0),
        (None, None, None),
        ("", "b", float("nan")),
    ]
    indexed_rows = [(n, *row) for n, row in enumerate(values * 2)]
    df = spark.createDataFrame(indexed_rows, "n int, a string, b string, x double")
    if collide:
        monkeypatch.setattr(codes, "_code", lambda columns: lit(1))
    decoded_df = codes.moved_as_codes(
        df, [("a", "b", "x")], lambda encoded_df: encoded_df.repartition(3, "n")
    )
    assert repr(decoded_df.orderBy("n").collect()) == repr(df.collect())
    assert ["a" in columns for columns in get_plan_step_columns(decoded_df)] == [
        collide
    ]


def test_stored_trips_are_shuffled_only_for_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ledger, "_FILES_PER_PART", 2)
    trip_ledger = create_ledger(spark, tmp_path)
    shuffled = spy_on_input_rows(monkeypatch, ledger, "moved_as_codes")
    for key in "abc":
        last_changes_df = merge_into_ledger(trip_ledger, [make_trip(key, company=None)])
    assert [sorted(row.unique_key for row in rows) for rows in shuffled] == [
        ["a"],
        ["b"],
        ["a", "b", "c"],
    ]
    assert len(list_data_files(trip_ledger.trips.path)) == 1
    trip_ledger.apply(last_changes_df)
    assert sorted(
        trip_ledger.trips.read().select("unique_key", "company").collect()
    ) == [(key, "Unknown") for key in "abc"]


def test_silver_shuffle_excludes_wide_and_derived_columns(spark, awkward_dir, written):
    assert_matches_table(
        JOBS["silver_trips"](spark, awkward_dir), run_sql("silver_trips", awkward_dir)
    )
    (columns,) = get_plan_step_columns(written["silver_trips"])
    assert (
        not {
            "taxi_id",
            "company",
            "pickup_location",
            "dropoff_latitude",
            "trip_end_datetime",
        }
        & columns.keys()
    )


def test_delivery_rewrites_trip_fact_without_shuffle(
    spark, awkward_dir, tmp_path, written
):
    JOBS["fact_taxi_trip"](spark, awkward_dir, tmp_path)
    JOBS["silver_trips_merge"](spark, awkward_dir, tmp_path)
    assert get_plan_step_columns(written["fact_taxi_trip"]) == []
    assert_matches_table(
        stored_table(spark, tmp_path, "fact_taxi_trip").read(),
        run_sql("fact_taxi_trip", awkward_dir, True),
    )


def test_hex_ids_are_compressed_on_disk(spark, tmp_path):
    ids_df = spark.range(20_000, numPartitions=1).select(
        sha1(col("id").cast("string")).alias("key")
    )
    (file,) = list_data_files(
        StoredTable(spark, str(tmp_path / "ids")).replace(ids_df).path
    )
    assert pq.read_metadata(file).num_rows == 20_000
    assert file.stat().st_size < 20_000 * 25


def test_single_partition_write_skips_sort(spark, tmp_path, written):
    table = StoredTable(spark, str(tmp_path / "numbers"))
    for write in (table.replace, lambda df: table.put("late", df)):
        write(spark.range(5))
        assert (
            get_plan_step_columns(
                written["numbers"].sortWithinPartitions("storage_part"), "Sort"
            )
            == []
        )
    assert (table.parts(), table.read().count()) == ({"main", "late"}, 10)


def test_vehicle_day_windows_use_integer_taxi_ids(spark, awkward_dir):
    catalog = Tables(spark, awkward_dir)
    assert {
        columns["taxi_id"]
        for columns in get_plan_step_columns(catalog["vehicle_day_measures"], "Window")
    } == {"bigint"}
    assert_matches_table(
        catalog["vehicle_activity_day"], run_sql("vehicle_activity_day", awkward_dir)
    )


def test_only_alert_candidate_days_are_recomputed(spark, awkward_dir, monkeypatch):
    calls = spy_on_input_rows(monkeypatch, vehicles, "depth_steps")
    alerts_df = JOBS["stream_capacity_alerts"](
        spark, awkward_dir, feed=in_two_mixed_batches
    )
    assert_matches_table(alerts_df, run_sql("stream_capacity_alerts", awkward_dir))
    days = {(row.taxi_id, row.activity_date) for row in calls[-1]}
    daily_seconds = [
        sum(
            row.end - row.start
            for row in calls[-1]
            if (row.taxi_id, row.activity_date) == day
        )
        for day in days
    ]
    assert min(daily_seconds) > 12 * 3600


def test_apply_changes_broadcasts_only_existing_keys(spark, monkeypatch):
    broadcast_inputs = spy_on_input_rows(monkeypatch, F, "broadcast")
    result_df = changes.apply_changes(
        spark.range(10), spark.range(8, 1000).withColumn("sign", lit(1)), ["id"]
    )
    assert sorted(row.id for row in result_df.collect()) == list(range(1000))
    assert max(map(len, broadcast_inputs)) == 2


@pytest.mark.parametrize(
    "name", ["vehicle_rolling_capacity", "fleet_hourly_load", "day_night_sensitivity"]
)
def test_utilization_windows_use_integer_taxi_ids(spark, awkward_dir, name):
    result_df = JOBS[name](spark, awkward_dir)
    assert {
        columns["taxi_id"]
        for columns in get_plan_step_columns(result_df, "Window")
        if "taxi_id" in columns
    } == {"bigint"}
    assert_matches_table(result_df, run_sql(name, awkward_dir))


def test_uniqueness_check_groups_only_values_with_duplicate_hashes(spark):
    pairs = [("a", None), (None, "a"), ("b", "c"), ("b", "c"), *[(None, None)] * 3]
    df = spark.createDataFrame(pairs, "x string, y string")
    duplicates_df = checks.find_duplicate_values(
        df, checks.Check("pair_unique", "pairs", unique=("x", "y"))
    )
    assert {(row.x, row.y, row.row_count) for row in duplicates_df.collect()} == {
        ("b", "c", 2),
        (None, None, 3),
    }
    assert "LeftSemi" in get_executed_plan(duplicates_df)


def test_stored_trips_are_labelled_without_shuffle(spark, awkward_dir):
    assert get_plan_step_columns(JOBS["silver_trips"](spark, awkward_dir)) == []


def test_vehicle_days_refresh_is_exact_without_new_key_lookup(
    spark, awkward_dir, monkeypatch
):
    lookup_inputs = spy_on_input_rows(monkeypatch, changes, "keys_to_look_up")
    days_df = JOBS["vehicle_days_refresh"](spark, awkward_dir)
    assert_matches_table(
        days_df,
        run_sql("vehicle_activity_day", awkward_dir, with_late_trips=True).select(
            days_df.columns
        ),
    )
    assert all("filing_date" in row for rows in lookup_inputs for row in rows)


def test_merge_report_requires_no_shuffle(spark, awkward_dir):
    merged_df = JOBS["silver_trips_merge"](spark, awkward_dir)
    assert get_plan_step_columns(merged_df) == []
    current_df = merged_df.filter("change_type != 'deleted'").drop("change_type")
    assert_matches_table(
        current_df,
        run_sql("silver_trips", awkward_dir, with_late_trips=True).select(
            current_df.columns
        ),
    )


@pytest.mark.parametrize("collide", [False, True])
def test_labels_over_broadcast_limit_are_joined_on_encoded_keys(
    spark, tmp_path, monkeypatch, collide
):
    taxis = [None, *(f"{n:0128}" for n in range(10))]
    companies = [None, "", "Blue", "Grün - Taxi 1"]
    trips = [
        make_trip(f"{taxi} {company}", taxi_id=taxi, company=company)
        for taxi in taxis
        for company in companies
    ]
    data_dir = write_inputs(tmp_path, raw_taxi_trips=trips)
    if collide:
        monkeypatch.setattr(codes, "_code", lambda columns: lit(1))
    with settings(spark, {joins.BROADCAST_LIMIT_SETTING: 100 * len(trips)}):
        labelled_df = JOBS["silver_trips"](spark, data_dir)
    assert bool(get_plan_step_columns(labelled_df)) == collide
    assert_matches_table(labelled_df, run_sql("silver_trips", data_dir))


def test_changes_over_broadcast_limit_join_only_affected_dates(spark, tmp_path):
    initial = [
        *(make_trip(f"old {n}", "2023-01-10 08:00") for n in range(100)),
        make_trip("stays"),
        make_trip("moves"),
        make_trip("goes"),
    ]
    inserts = [make_trip(f"new {n}") for n in range(10)]
    first_batch = [
        *inserts,
        make_trip("moves", "2023-02-01 08:00"),
        make_trip("goes", trip_start_timestamp=None),
    ]
    second_batch = [make_trip("moves", "2022-12-01 08:00")]
    expected = {
        row["unique_key"]: change_type
        for change_type, rows in [("unchanged", initial), ("inserted", inserts)]
        for row in rows
    }
    with settings(spark, {joins.BROADCAST_LIMIT_SETTING: 500}):
        for batch_id, rows in enumerate([first_batch, second_batch, first_batch]):
            data_dir = write_inputs(
                tmp_path / str(batch_id), raw_taxi_trips=initial, late_taxi_trips=rows
            )
            merged_df = JOBS["silver_trips_merge"](spark, data_dir, tmp_path / "out")
    assert 0 < count_shuffled_rows(merged_df) < 50
    actual = sorted((row.unique_key, row.change_type) for row in merged_df.collect())
    assert actual == sorted(
        (expected | {"moves": "updated", "goes": "deleted"}).items()
    )
    current_df = merged_df.filter("change_type != 'deleted'").drop("change_type")
    combined_dir = write_inputs(
        tmp_path / "whole", raw_taxi_trips=initial + first_batch + second_batch
    )
    assert_matches_table(
        current_df, run_sql("silver_trips", combined_dir).select(current_df.columns)
    )


def test_stored_trips_are_clustered_by_taxi_id(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        raw_taxi_trips=[make_trip(str(n), taxi_id=f"taxi {n % 5}") for n in range(20)],
    )
    JOBS["silver_trips"](spark, data_dir, data_dir)
    (file,) = list_data_files(stored_table(spark, data_dir, "silver_trips").path)
    assert pq.read_table(file)["taxi_id"].to_pylist() == [
        f"taxi {n // 4}" for n in range(20)
    ]


@pytest.mark.parametrize("keys, shuffles", [(2000, 1), (1, 2)])
def test_depth_steps_bounds_task_size_and_adds_shuffle_only_for_skew(
    spark, monkeypatch, keys, shuffles
):
    monkeypatch.setattr(intervals, "_INTERVALS_PER_TASK", 100)
    df = spark.range(2000).select(
        (col("id") % keys).alias("key"), lit(0).alias("start"), lit(5).alias("end")
    )
    steps_df = intervals.depth_steps(df, ["key"], 10)
    assert len(get_plan_step_columns(steps_df)) == shuffles
    by_task = steps_df.withColumn("task", spark_partition_id()).groupBy("task")
    tasks = by_task.agg(
        F.count("*").alias("steps"), F.sum("depth").alias("depth")
    ).collect()
    assert (
        max(task.steps for task in tasks) < 300
        and sum(task.depth for task in tasks) == 2000
    )


@pytest.mark.parametrize("crowd", [0, 200])
def test_merge_intervals_bounds_task_size(spark, monkeypatch, crowd):
    monkeypatch.setattr(intervals, "_INTERVALS_PER_TASK", 100)
    key = greatest("id", lit(0)).alias("key")
    df = spark.range(-crowd, 4000).select(
        key, lit(5).alias("start"), lit(15).alias("end")
    )
    merged_rows = (
        intervals.merge_intervals(df, ["key"], 10)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert max(Counter(row.task for row in merged_rows).values()) <= 100
    actual = sorted(
        (row.key, row.start, row.end, row.members, row.max_depth) for row in merged_rows
    )
    assert actual == [
        (0, 5, 15, crowd + 1, crowd + 1),
        *((n, 5, 15, 1, 1) for n in range(1, 4000)),
    ]


@pytest.mark.parametrize("name", ["vehicle_active_intervals", "overlap_inflation"])
def test_intervals_are_merged_without_shuffling_depth_steps(spark, awkward_dir, name):
    result_df = JOBS[name](spark, awkward_dir)
    assert not any("at" in columns for columns in get_plan_step_columns(result_df))
    assert_matches_table(result_df, run_sql(name, awkward_dir))
