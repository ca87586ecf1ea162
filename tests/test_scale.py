"""Tests for the query plans used on large or skewed data (forced here on small inputs) and for empty inputs."""

from __future__ import annotations

import inspect
import re

import pytest
from pyspark.sql.functions import col, format_string, lit, sha1, when

from tests.support import (
    LARGE_TABLE_CONF,
    assert_matches_table,
    get_executed_plan,
    run_sql,
    settings,
    make_trip,
    write_inputs,
    written_plans,
)
from tripflow.jobs import JOBS
from tripflow.models import silver
from tripflow.operators import dedup
from tripflow.plans.catalog import Tables, get_trip_ledger


@pytest.mark.parametrize(
    "name",
    [
        "silver_trips",
        "executive_trip_table",
        "vehicle_activity_day",
        "rejected_trips",
        "profile_duplicate_rows",
        "duplicate_key_conflicts",
        "stream_silver_upsert",
    ],
)
def test_results_match_reference_with_broadcast_disabled(spark, awkward_dir, name):
    with settings(spark, LARGE_TABLE_CONF | {"spark.sql.ansi.enabled": "false"}):
        assert_matches_table(JOBS[name](spark, awkward_dir), run_sql(name, awkward_dir))


@pytest.mark.parametrize(
    "name",
    [
        "silver_trips",
        "executive_trip_table",
        "vehicle_activity_day",
        "pickup_geospatial",
    ],
)
def test_large_tables_use_no_broadcast_or_cartesian_join(spark, awkward_dir, name):
    with settings(spark, LARGE_TABLE_CONF):
        assert not re.search(
            "Broadcast|Cartesian", get_executed_plan(Tables(spark, awkward_dir)[name])
        )


def test_skewed_trip_key_is_reduced_before_shuffle(spark, awkward_dir):
    with settings(spark, LARGE_TABLE_CONF):
        plan = get_executed_plan(Tables(spark, awkward_dir)["winning_trips"])
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_skewed_key_in_incremental_batch_is_reduced_before_shuffle(
    spark, awkward_dir, tmp_path
):
    JOBS["silver_trips"](spark, awkward_dir, tmp_path)
    with settings(spark, LARGE_TABLE_CONF):
        changes_df = get_trip_ledger(spark, tmp_path).changes(
            Tables(spark, awkward_dir)["late_taxi_trips"]
        )
        assert re.search(
            r"Exchange.*\n.*WindowGroupLimit.*Partial", get_executed_plan(changes_df)
        )


@pytest.mark.parametrize(
    "name",
    [
        "silver_trips",
        "fact_taxi_trip",
        "tip_earners_daily",
        "vehicle_utilization_report",
    ],
)
def test_large_input_is_deduplicated_once(spark, awkward_dir, monkeypatch, name):
    staged_plans, original_staged = [], dedup.staged
    monkeypatch.setattr(
        dedup,
        "staged",
        lambda df: staged_plans.append(get_executed_plan(df)) or original_staged(df),
    )
    with settings(spark, LARGE_TABLE_CONF), written_plans() as plans:
        JOBS[name](spark, awkward_dir)
    assert [plan.count("Exchange") for plan in staged_plans] == [1]
    assert not any("hashpartitioning(unique_key" in plan for plan in plans.values())


def test_trip_tables_are_built_from_stored_silver_without_shuffle(
    spark, awkward_dir, tmp_path
):
    catalog = Tables(spark, awkward_dir)
    catalog.publish(["silver_trips", "dim_weather", "dim_holiday"], tmp_path)
    with written_plans() as plans:
        catalog.publish(["executive_trip_table", "fact_taxi_trip"], tmp_path)
    assert not re.search(
        r"\bExchange", plans["fact_taxi_trip"] + plans["executive_trip_table"]
    )


def test_top_tip_earners_scans_only_recent_partitions(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        raw_taxi_trips=[
            make_trip(str(n), f"2023-{n:02}-15 08:00") for n in range(1, 13)
        ],
    )
    JOBS["fact_taxi_trip"](spark, data_dir, data_dir)
    earners_df = JOBS["top_tip_earners"](spark, data_dir)
    assert sorted(
        re.search(r"=2023-(..)/", path)[1] for path in earners_df.inputFiles()
    ) == ["09", "10", "11", "12"]
    assert earners_df.first().trip_count == 3


def test_filters_and_column_pruning_push_down_through_deduplication(spark, awkward_dir):
    long_trips_df = (
        Tables(spark, awkward_dir)["clean_trips"]
        .filter("trip_seconds >= 7200")
        .select("trip_miles")
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        scans = [
            line
            for line in get_executed_plan(long_trips_df).splitlines()
            if "FileScan" in line
        ]
    assert any(
        "GreaterThanOrEqual(trip_seconds,7200)" in scan and "taxi_id" not in scan
        for scan in scans
    )


def test_vehicle_day_measures_use_two_shuffles_and_no_join(
    spark, awkward_dir, tmp_path
):
    JOBS["silver_trips"](spark, awkward_dir, tmp_path)
    plan = get_executed_plan(Tables(spark, tmp_path)["vehicle_day_measures"])
    assert (plan.count("Exchange"), plan.count("FileScan"), plan.count("Join")) == (
        2,
        1,
        0,
    )
    assert all(
        "slice_start" in keys for keys in re.findall(r"hashpartitioning\((.*)\)", plan)
    )


def test_large_fleet_with_shared_id_prefix_is_numbered_in_parallel(spark):
    taxi_id = format_string("medallion-%06d", "id").alias("taxi_id")
    trips_df = spark.range(40_000).select(lit("Blue").alias("company"), taxi_id)
    with settings(
        spark,
        LARGE_TABLE_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        labels_df = silver.number_taxis(trips_df)
        assert len(labels_df.inputFiles()) == int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        assert [row.taxi_number for row in sorted(labels_df.collect())] == list(
            range(1, 40_001)
        )


def test_label_join_splits_skewed_partition(spark):
    taxi_id = (
        when(col("id") % 3 == 0, "hot")
        .otherwise((col("id") % 1000).cast("string"))
        .alias("taxi_id")
    )
    key = sha1(col("id").cast("string")).alias("key")
    trips_df = spark.range(60_000, numPartitions=12).select(
        key, taxi_id, lit("Blue").alias("company")
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": 40,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, LARGE_TABLE_CONF | skew_join_conf):
        assert "skew=true" in get_executed_plan(
            silver.with_taxi_labels(trips_df, silver.label_lookup(trips_df))
        )


@pytest.mark.parametrize(
    "name",
    ["page_text", "evidence_sentences", "search_result_links", "url_normalization"],
)
def test_page_jobs_use_no_shuffle_and_at_most_one_arrow_udf_pass(
    spark, small_sample_dir, name
):
    plan = get_executed_plan(JOBS[name](spark, small_sample_dir))
    assert (
        "Exchange" not in plan
        and "BatchEvalPython" not in plan
        and plan.count("ArrowEvalPython") <= 1
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


EMPTY_INPUT_ROW_COUNTS = {
    **{name: 21 for name in JOBS if name.startswith("warehouse_")},
    **{
        f"profile_{name}": 1
        for name in ("overview", "nulls", "statistics", "outliers", "anomalies")
    },
    "profile_quantiles": 6,
    "quality_gate": 14,
    "block_changeover_hours": 168,
    "crawl_summary": 1,
}

# Jobs that train or load a GBT model, or read a CSV file, have their own empty-input tests.
NON_BOOSTING_JOBS = [
    name
    for name, job in JOBS.items()
    if not {"settings", "model_dir"} & inspect.signature(job).parameters.keys()
    and name != "predictions_file_scoring"
]


@pytest.mark.thorough
@pytest.mark.parametrize("name", NON_BOOSTING_JOBS)
def test_non_boosting_jobs_accept_empty_inputs(spark, empty_dir, name):
    assert len(JOBS[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
