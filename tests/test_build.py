"""Tests for full builds, resumed builds and the quality gate."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    assert_matches_table,
    assert_same_rows,
    assert_warehouse_matches_sql,
    list_data_files,
    make_holiday,
    outage_at,
    read_rows,
    run_sql,
    make_trip,
    local_to_utc,
    make_weather_day,
    write_inputs,
)
from tripflow.forecast.scoring import predictions_upload
from tripflow.jobs import JOBS
from tripflow.plans import build
from tripflow.plans.catalog import MODELS, STORED_SUBSTITUTES, Tables, stored_table
from tripflow.quality import checks
from tripflow.sources.stored import PARTITION_COLUMN, IncompleteTableError

ALL_TABLES = build.get_layer_tables(*build.LAYER_STEPS)

CLEAN_INPUTS = {
    "raw_taxi_trips": [
        make_trip("a"),
        make_trip("b", trip_end_timestamp=local_to_utc("2023-03-02 08:59")),
    ],
    "raw_weather": [make_weather_day("2023-03-01")],
    "raw_holidays": [
        make_holiday("2023-03-01"),
        make_holiday("2023-03-01", "Second name"),
    ],
}


def test_tables_are_built_in_dependency_order():
    def get_stored_dependencies(name: str, target_table: str) -> set[str]:
        dependencies = set()
        for source in MODELS[name].inputs if name in MODELS else ():
            stored_name = STORED_SUBSTITUTES.get(source, source)
            dependencies |= (
                {stored_name}
                if stored_name in ALL_TABLES and stored_name != target_table
                else get_stored_dependencies(source, target_table)
            )
        return dependencies

    built_tables = set()
    for step in (step for steps in build.LAYER_STEPS.values() for step in steps):
        assert all(get_stored_dependencies(name, name) <= built_tables for name in step)
        built_tables |= set(step)
    assert len(built_tables) == 21


@pytest.fixture(scope="module")
def resumed(spark, awkward_dir, tmp_path_factory):
    """Build a warehouse from older inputs, rebuild it through silver from new inputs, then resume that build."""
    warehouse = str(tmp_path_factory.mktemp("warehouse"))
    build.build_warehouse(
        spark, write_inputs(tmp_path_factory.mktemp("older"), **CLEAN_INPUTS), warehouse
    )
    build.build_warehouse(spark, awkward_dir, warehouse, last_layer="silver")
    completed_files = list_data_files(Path(warehouse, "bronze")) | list_data_files(
        Path(warehouse, "silver")
    )

    fact_table = stored_table(spark, warehouse, "fact_taxi_trip")
    Tables(spark, awkward_dir)["fact_taxi_trip"].limit(5).write.mode(
        "overwrite"
    ).parquet(fact_table.path)
    with pytest.raises(IncompleteTableError):
        fact_table.read()
    return (
        warehouse,
        completed_files,
        build.warehouse_build_resume(spark, awkward_dir, warehouse).collect(),
    )


def test_resume_keeps_only_tables_completed_by_current_build(
    spark, awkward_dir, resumed
):
    warehouse, completed_files, report = resumed
    assert {row.table_name for row in report if row.outcome == "kept"} == set(
        build.get_layer_tables("bronze", "silver")
    )
    assert completed_files <= list_data_files(warehouse)
    assert_warehouse_matches_sql(spark, warehouse, awkward_dir)
    results_df = spark.read.parquet(f"{warehouse}/quality/results").drop(
        PARTITION_COLUMN
    )
    assert_matches_table(
        results_df, run_sql("quality_gate", awkward_dir).drop_columns("gold_released")
    )


@pytest.mark.parametrize(
    "name",
    [
        "top_tip_earners",
        "top_over_capacity_vehicles",
        "holiday_effect",
        "area_flow_matrix",
        "layer_reconciliation",
    ],
)
def test_jobs_run_on_warehouse_without_raw_inputs(spark, awkward_dir, resumed, name):
    assert_matches_table(JOBS[name](spark, resumed[0]), run_sql(name, awkward_dir))


@pytest.mark.parametrize(
    "name", ["silver_trips", "fact_taxi_trip", "vehicle_activity_day"]
)
def test_table_can_be_rebuilt_in_place(spark, awkward_dir, tmp_path, name):
    JOBS["bronze_trips_landing"](spark, awkward_dir, tmp_path)
    JOBS[name](spark, tmp_path, tmp_path)
    assert_matches_table(
        JOBS[name](spark, tmp_path, tmp_path), run_sql(name, awkward_dir)
    )


def test_resume_rebuilds_from_scratch_when_inputs_change(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "in", **CLEAN_INPUTS)
    warehouse = str(tmp_path / "out")
    build.build_warehouse(spark, data_dir, warehouse, last_layer="bronze")
    write_inputs(tmp_path / "in", raw_taxi_trips=[make_trip("only")])
    report = build.build_warehouse(
        spark, data_dir, warehouse, resume=True, last_layer="bronze"
    ).collect()
    assert [(row.outcome, row.row_count) for row in report] == [
        ("built", 1),
        ("built", 0),
        ("built", 0),
    ]


def test_quality_gate_publishes_clean_data_and_preserves_gold_on_failure(
    spark, tmp_path
):
    warehouse = tmp_path / "out"
    results = build.quality_gate(
        spark, write_inputs(tmp_path / "clean", **CLEAN_INPUTS), warehouse
    ).collect()
    assert len(results) == 14 and all(
        row.passed and row.gold_released for row in results
    )
    assert all(
        stored_table(spark, warehouse, name).is_complete()
        for name in build.get_layer_tables("gold")
    )
    published_files = list_data_files(warehouse / "gold")

    dirty_dir = write_inputs(
        tmp_path / "dirty",
        **CLEAN_INPUTS | {"raw_taxi_trips": [make_trip("refund", trip_total=-1.0)]},
    )
    results = build.quality_gate(spark, dirty_dir, warehouse).collect()
    assert [row.check_name for row in results if not row.passed] == [
        "trip_total_nonnegative"
    ]
    assert not any(row.gold_released for row in results)
    assert list_data_files(warehouse / "gold") == published_files
    (violation,) = spark.read.parquet(
        str(warehouse / "quality" / "violations")
    ).collect()
    assert '"unique_key":"refund"' in violation.record


def test_invariant_checks_detect_injected_violations(spark, tmp_path):
    catalog = Tables(spark, write_inputs(tmp_path, raw_taxi_trips=[make_trip("a")]))

    def count_violations(table_name, df):
        return dict(
            checks.find_violations(table_name, df).groupBy("check_name").sum().collect()
        )

    trip_df = catalog["silver_trips"]
    activity_df = catalog["vehicle_activity_day"]
    null_key_df = trip_df.withColumn("unique_key", lit(None).cast("string"))
    assert count_violations("silver_trips", null_key_df.union(null_key_df)) == {
        "trip_key_unique": 1,
        "trip_key_present": 2,
    }
    null_end_time_df = trip_df.withColumn(
        "trip_end_timestamp", lit(None).cast("timestamp_ntz")
    )
    assert count_violations("silver_trips", null_end_time_df) == {
        "trip_timestamps_valid": 1
    }

    excess_minutes_df = activity_df.withColumn("active_minutes", lit(11.0))
    assert count_violations("vehicle_activity_day", excess_minutes_df) == {
        "vehicle_day_valid": 1
    }
    assert count_violations(
        "vehicle_activity_day", excess_minutes_df.union(activity_df)
    ) == {"vehicle_day_valid": 2}
    with pytest.raises(checks.DataQualityError, match="vehicle_day_valid"):
        checks.validate_table("vehicle_activity_day", excess_minutes_df)


def test_quality_gate_validates_latest_input_when_input_dir_is_warehouse(
    spark, tmp_path
):
    data_dir = write_inputs(tmp_path, **CLEAN_INPUTS)
    JOBS["bronze_trips_landing"](spark, data_dir, data_dir)
    assert build.quality_gate(spark, data_dir, data_dir).first().gold_released
    write_inputs(
        tmp_path,
        **CLEAN_INPUTS | {"raw_taxi_trips": [make_trip("refund", trip_total=-1.0)]},
    )
    assert not build.quality_gate(spark, data_dir, data_dir).first().gold_released


def test_rebuild_uses_latest_prediction_run_unless_uploaded_forecast_requested(
    spark, tmp_path
):
    runs = [
        {"run_id": n, "trip_date": "2023-03-01", "predicted_total_trips": float(n)}
        for n in (1, 2)
    ]
    data_dir = write_inputs(tmp_path, **CLEAN_INPUTS, prediction_runs=runs[:1])
    predictions_upload(spark, data_dir, data_dir)
    write_inputs(tmp_path, **CLEAN_INPUTS, prediction_runs=runs)
    for uploaded_forecast, expected in [(False, 2.0), (True, 1.0)]:
        build.build_warehouse(
            spark, data_dir, data_dir, uploaded_forecast=uploaded_forecast
        )
        assert {
            row.predicted_total_trips
            for row in Tables(spark, data_dir)["forecast_dashboard"].collect()
        } == {expected}


def test_gated_build_keeps_last_good_tables_on_check_or_write_failure(
    spark, awkward_dir, tmp_path
):
    clean_dir = write_inputs(tmp_path / "in", **CLEAN_INPUTS)
    warehouse = tmp_path / "out"
    first_report = build.warehouse_gated_build(spark, clean_dir, warehouse)
    assert {(row.outcome, row.failed_checks) for row in first_report.collect()} == {
        ("published", 0)
    }
    assert_warehouse_matches_sql(spark, warehouse, clean_dir)
    published_files = list_data_files(warehouse / "gold") | list_data_files(
        warehouse / "report"
    )

    second_report = build.warehouse_gated_build(spark, awkward_dir, warehouse).collect()
    num_failed_checks = (
        run_sql("quality_gate", awkward_dir)["passed"].to_pylist().count(False)
    )
    expected = [
        (row["table_name"], row["layer"], outcome, row["row_count"], num_failed_checks)
        for data_dir, layers, outcome in [
            (awkward_dir, "bronze silver", "published"),
            (clean_dir, "gold report", "held"),
        ]
        for row in run_sql("warehouse_full_build", data_dir).to_pylist()
        if row["layer"] in layers
    ]
    assert_same_rows(second_report, expected)
    assert (
        list_data_files(warehouse / "gold") | list_data_files(warehouse / "report")
        == published_files
    )

    with outage_at("fact_taxi_trip"):
        JOBS["fact_taxi_trip"](spark, warehouse, warehouse)
    assert_matches_table(
        Tables(spark, warehouse)["fact_taxi_trip"], run_sql("fact_taxi_trip", clean_dir)
    )


def test_weather_reload_rebuilds_dependent_tables_from_stored_trips(
    spark, awkward_dir, tmp_path
):
    inputs = {name: read_rows(awkward_dir, name) for name in build.BUILD_INPUTS}
    warehouse = tmp_path / "out"
    initial_dir = write_inputs(
        tmp_path / "older", **inputs | {"raw_weather": inputs["raw_weather"][:3]}
    )
    row_counts_before = dict(
        build.warehouse_full_build(spark, initial_dir, warehouse)
        .drop("layer")
        .collect()
    )
    files_before = list_data_files(warehouse)

    reload_dir = write_inputs(
        tmp_path / "new",
        raw_weather=inputs["raw_weather"],
        prediction_runs=inputs["prediction_runs"],
    )
    report = build.warehouse_weather_reload(spark, reload_dir, warehouse)
    assert_warehouse_matches_sql(spark, warehouse, awkward_dir)
    assert_matches_table(
        report.drop("outcome", "rows_before"),
        run_sql("warehouse_full_build", awkward_dir),
    )
    rows = report.collect()
    assert {row.table_name: row.rows_before for row in rows} == row_counts_before
    rewritten_tables = {
        path.parents[1].name for path in list_data_files(warehouse) - files_before
    } - {"results", "violations"}
    assert (
        rewritten_tables == {row.table_name for row in rows if row.outcome == "rebuilt"}
        and len(rewritten_tables) == 8
    )
    results_df = spark.read.parquet(f"{warehouse}/quality/results").drop(
        PARTITION_COLUMN
    )
    assert_matches_table(
        results_df, run_sql("quality_gate", awkward_dir).drop_columns("gold_released")
    )


def test_pickup_geography_is_stored_as_struct(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, raw_taxi_trips=[make_trip("a", pickup_location="POINT (-87.5 41.25)")]
    )
    JOBS["pickup_geospatial"](spark, data_dir, data_dir)
    point = Tables(spark, data_dir)["pickup_geospatial"].first().pickup_geography
    assert point.asDict() == {"longitude": -87.5, "latitude": 41.25}
