"""Applying a late delivery matches a full rebuild and rewrites only the affected partitions."""

from __future__ import annotations

import pytest

from tests.support import (
    LARGE_TABLE_CONF,
    assert_matches_table,
    assert_same_rows,
    assert_warehouse_matches_sql,
    list_data_files,
    outage_at,
    run_sql,
    settings,
    make_trip,
    write_inputs,
)
from tripflow.plans import build, delivery
from tripflow.plans.catalog import Tables, stored_table
from tripflow.sources.stored import PARTITION_COLUMN, PERIOD_LENGTHS, PERIOD_SETTING


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_silver_trips_merge(spark, data_dir):
    snapshots = (
        run_sql("silver_trips", data_dir, with_late_trips)
        for with_late_trips in (False, True)
    )
    before, after = (
        {row["unique_key"]: row for row in snapshot.to_pylist()}
        for snapshot in snapshots
    )

    def get_change_type(key: str) -> str:
        if key not in before or key not in after:
            return "inserted" if key in after else "deleted"
        return (
            "unchanged"
            if before[key] | {"taxi_label": ""} == after[key] | {"taxi_label": ""}
            else "updated"
        )

    merged_df = delivery.silver_trips_merge(spark, data_dir)
    expected = [
        (key, get_change_type(key), *map(after.get(key, {}).get, merged_df.columns[2:]))
        for key in before | after
    ]
    assert {row[1] for row in expected} == {
        "inserted",
        "deleted",
        "updated",
        "unchanged",
    }
    assert_same_rows(merged_df.collect(), expected)


def test_company_daily_refresh(spark, data_dir):
    expected = run_sql("company_daily_performance", data_dir, with_late_trips=True)
    assert_matches_table(delivery.company_daily_refresh(spark, data_dir), expected)


def test_vehicle_days_refresh(spark, data_dir, tmp_path):
    refreshed_df = delivery.vehicle_days_refresh(spark, data_dir, tmp_path)
    expected = run_sql("vehicle_activity_day", data_dir, with_late_trips=True)
    assert_matches_table(refreshed_df, expected.select(refreshed_df.columns))
    assert_matches_table(
        spark.read.parquet(f"{tmp_path}/gold/vehicle_activity_day").drop(
            PARTITION_COLUMN
        ),
        expected,
    )


def test_warehouse_delivery_recovers_from_failure_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    warehouse = str(tmp_path)
    build.build_warehouse(spark, awkward_dir, warehouse)
    with outage_at("fact_taxi_trip"):
        delivery.apply_delivery(spark, warehouse, awkward_dir)
    for _ in range(2):
        delivery.apply_delivery(spark, warehouse, awkward_dir)
        assert_warehouse_matches_sql(
            spark, warehouse, awkward_dir, with_late_trips=True
        )


@pytest.mark.parametrize("failing_table", ["winners", "silver_trips", "taxi_labels"])
@pytest.mark.parametrize("then", ["the same rows elsewhere", "another delivery"])
def test_failed_delivery_is_applied_exactly_once(spark, tmp_path, failing_table, then):
    initial = [make_trip("a"), make_trip("moves", taxi_id="leaves")]
    late = [make_trip("new", taxi_id="joins"), make_trip("moves", "2023-02-01 08:00")]
    next_batch = [
        make_trip("other"),
        make_trip("new", "2023-01-01 08:00", taxi_id="joins"),
    ] * (then == "another delivery")
    warehouse = tmp_path / "out"
    delivery.process_pending_trips(
        spark, warehouse, write_inputs(tmp_path / "first", raw_taxi_trips=initial)
    )
    with outage_at(failing_table):
        delivery.apply_delivery(
            spark, warehouse, write_inputs(tmp_path / "failed", late_taxi_trips=late)
        )
    delivery.apply_delivery(
        spark,
        warehouse,
        write_inputs(tmp_path / "next", late_taxi_trips=next_batch or late[::-1]),
    )

    combined_dir = write_inputs(
        tmp_path / "whole", raw_taxi_trips=initial + late + next_batch
    )
    catalog = Tables(spark, warehouse)
    assert_matches_table(
        catalog["raw_taxi_trips"], run_sql("bronze_trips_landing", combined_dir)
    )
    assert_matches_table(catalog["silver_trips"], run_sql("silver_trips", combined_dir))


@pytest.mark.parametrize("period", ["month", "day"])
def test_rewrites_only_affected_partitions_without_reading_raw_history(
    spark, tmp_path, period
):
    initial = [
        make_trip("january", "2023-01-15 08:00"),
        make_trip("stays in april", "2023-04-02 08:00"),
        make_trip("moves away", "2023-04-15 08:00"),
        make_trip("runs for weeks", "2023-05-20 00:00", 50 * 86400),
        make_trip("spills over", "2023-09-30 23:30", 3600),
        make_trip("gets another label", "2023-11-15 08:00", taxi_id="z", company="Red"),
        make_trip("december", "2023-12-15 08:00"),
    ]
    late = [
        make_trip("january", "2023-01-15 08:00"),
        make_trip("moves away", "2023-03-15 08:00"),
        make_trip("inside the long one", "2023-07-02 08:00"),
        make_trip("of a new taxi", "2023-07-02 08:00", taxi_id="a", company="Red"),
        make_trip("spills over", trip_start_timestamp=None),
        make_trip("december", "2023-12-16 08:00"),
    ]
    data_dir = write_inputs(
        tmp_path / "in", raw_taxi_trips=initial, late_taxi_trips=late
    )
    warehouse = tmp_path / "out"
    start_date_tables = ["silver_trips", "fact_taxi_trip", "company_daily_performance"]
    activity_table = "vehicle_activity_day"
    with settings(spark, {PERIOD_SETTING: period}):
        for name in ["raw_taxi_trips", *start_date_tables, activity_table]:
            Tables(spark, data_dir, warehouse).publish([name], warehouse)
    files_before = list_data_files(warehouse)
    # Corrupt the bronze files so that any attempt to read previously ingested raw rows fails.
    for path in list_data_files(warehouse / "bronze"):
        path.write_bytes(b"not Parquet")
    delivery.apply_delivery(
        spark, warehouse, write_inputs(tmp_path / "late", late_taxi_trips=late)
    )

    affected_dates = {"2023-03-15", "2023-04-15", "2023-07-02", "2023-09-30"}
    for name in [*start_date_tables, activity_table]:
        table = stored_table(spark, warehouse, name)
        dates = (
            affected_dates | {"2023-10-01", "2023-11-15"}
            if name == activity_table
            else affected_dates
        )
        assert_matches_table(
            table.read(), run_sql(name, data_dir, with_late_trips=True)
        )
        rewritten_partitions = {
            path.parent.name for path in list_data_files(table.path) - files_before
        }
        assert rewritten_partitions == {
            f"{PARTITION_COLUMN}={date[: PERIOD_LENGTHS[period]]}" for date in dates
        }


def test_job_can_be_retried_after_failed_initial_build(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "in",
        raw_taxi_trips=[make_trip("a")],
        late_taxi_trips=[make_trip("b", seconds=1200)],
    )
    with outage_at("taxi_labels"):
        delivery.vehicle_days_refresh(spark, data_dir, tmp_path / "out")
    (day,) = delivery.vehicle_days_refresh(spark, data_dir, tmp_path / "out").collect()
    assert (day.active_minutes, day.trip_count) == (20.0, 2)


def test_tie_break_uses_raw_company_value(spark, tmp_path):
    initial = [
        make_trip("missing", company=None),
        make_trip("literal", company="Unknown"),
    ]
    data_dir = write_inputs(
        tmp_path,
        raw_taxi_trips=initial,
        late_taxi_trips=[make_trip("missing"), make_trip("literal")],
    )
    merged_df = delivery.silver_trips_merge(spark, data_dir).select(
        "unique_key", "change_type", "company"
    )
    assert_same_rows(
        merged_df.collect(),
        [("missing", "unchanged", "Unknown"), ("literal", "updated", "Blue")],
    )


@pytest.mark.parametrize(
    "job, statement",
    [
        (delivery.company_daily_refresh, "company_daily_performance"),
        (delivery.vehicle_days_refresh, "vehicle_activity_day"),
    ],
)
def test_delivery_over_broadcast_limit_is_idempotent(
    spark, awkward_dir, tmp_path, job, statement
):
    with settings(spark, LARGE_TABLE_CONF):
        job(spark, awkward_dir, tmp_path)
        refreshed_df = job(spark, awkward_dir, tmp_path)
    assert_matches_table(
        refreshed_df,
        run_sql(statement, awkward_dir, with_late_trips=True).select(
            refreshed_df.columns
        ),
    )


def test_missing_silver_table_is_built_before_label_refresh(
    spark, awkward_dir, tmp_path
):
    Tables(spark, awkward_dir).publish(["fact_taxi_trip"], tmp_path)
    delivery.apply_delivery(spark, tmp_path, awkward_dir)
    expected = run_sql("fact_taxi_trip", awkward_dir, with_late_trips=True)
    assert_matches_table(Tables(spark, tmp_path)["fact_taxi_trip"], expected)


def test_successive_deliveries_are_cumulative(spark, tmp_path):
    initial = [make_trip("a")]
    first_batch = [make_trip("b", trip_start_timestamp=None)]
    second_batch = [make_trip("b"), make_trip("c", taxi_id="new")]
    for name, late in [
        ("monday", first_batch),
        ("tuesday", second_batch),
        ("wednesday", []),
    ]:
        data_dir = write_inputs(
            tmp_path / name, raw_taxi_trips=initial, late_taxi_trips=late
        )
        merged_df = delivery.silver_trips_merge(spark, data_dir, tmp_path / "out")
    expected = [("a", "Blue - Taxi 0002"), ("c", "Blue - Taxi 0001")]
    assert_same_rows(merged_df.select("unique_key", "taxi_label").collect(), expected)


def test_warehouse_delivery_refresh(spark, small_sample_dir):
    expected = run_sql("warehouse_full_build", small_sample_dir, with_late_trips=True)
    assert_matches_table(
        delivery.warehouse_delivery_refresh(spark, small_sample_dir), expected
    )
