"""Warehouse build jobs: full build, resumed build, quality-gated build and weather reload."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, explode, lit

from tripflow.plans.catalog import MODELS, Tables, depends_on, stored_table
from tripflow.quality import checks
from tripflow.session import run_concurrently
from tripflow.sources import files
from tripflow.sources.inputs import input_path
from tripflow.sources.scratch import materialize, resolve_output_dir, staged

log = logging.getLogger(__name__)

BUILD_INPUTS = (
    "raw_taxi_trips",
    "raw_weather",
    "raw_holidays",
    "community_areas",
    "prediction_runs",
)

# Layers in build order. Within a layer, the tables in each step depend only on tables from earlier steps.
LAYER_STEPS = {
    "bronze": [("raw_taxi_trips", "raw_weather", "raw_holidays")],
    "silver": [("silver_trips", "silver_weather", "silver_holidays")],
    "gold": [
        (
            "dim_weather",
            "dim_holiday",
            "dim_community_area",
            "fact_taxi_trip",
            "vehicle_activity_day",
        ),
        ("fact_daily_demand", "pickup_geospatial"),
    ],
    "report": [
        (
            "daily_operations_kpis",
            "company_daily_performance",
            "tip_earners_daily",
            "executive_trip_table",
            "holiday_weather_impact",
            "vehicle_utilization_report",
            "daily_forecast_features",
            "forecast_dashboard",
        )
    ],
}


def get_layer_steps(*layers: str) -> list[tuple[str, ...]]:
    return [step for layer in layers for step in LAYER_STEPS[layer]]


def get_layer_tables(*layers: str) -> list[str]:
    return [name for step in get_layer_steps(*layers) for name in step]


def _resolve_build_id(
    spark: SparkSession, input_dir: str, output_dir: str, resume: bool
) -> str:
    """Return the previous build ID when resuming with unchanged inputs; otherwise record and return a new one."""
    path = files.join(output_dir, "_build.json")
    fingerprints = {
        name: files.fingerprint(spark, input_path(input_dir, name))
        for name in BUILD_INPUTS
    }
    metadata = files.read_metadata(spark, path)
    if not resume or metadata.get("inputs") != fingerprints:
        metadata = {"build_id": uuid.uuid4().hex, "inputs": fingerprints}
        files.write_metadata(spark, path, metadata)
    return metadata["build_id"]


def report_tables(
    spark: SparkSession, warehouse_dir: str, outcomes: Mapping[str, str]
) -> DataFrame:
    """Return one row per table with its layer, build outcome and current row count."""

    def tag_rows(name: str) -> DataFrame:
        return stored_table(spark, warehouse_dir, name).scan().select(lit(name), lit(1))

    complete_tables = [
        name
        for name in outcomes
        if stored_table(spark, warehouse_dir, name).is_complete()
    ]
    zero_counts = spark.range(1, numPartitions=1).select(
        explode(lit(list(outcomes))), lit(0)
    )
    tagged_rows = reduce(
        DataFrame.union, map(tag_rows, complete_tables), zero_counts
    ).toDF("table_name", "rows")
    table_index = array_position(lit(list(outcomes)), col("table_name")) - 1
    report = tagged_rows.groupBy("table_name").agg(
        lit([MODELS[name].layer for name in outcomes])[table_index].alias("layer"),
        lit(list(outcomes.values()))[table_index].alias("outcome"),
        F.sum("rows").alias("row_count"),
    )
    return materialize(report.orderBy(table_index))


def _prepare_rebuild(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    names: Collection[str],
    uploaded_forecast: bool = False,
) -> Tables:
    """Return a catalog that rebuilds ``names``. Fails fast if a required input has an invalid schema."""
    tables = Tables(
        spark,
        input_dir,
        warehouse_dir,
        rebuild=[*names, *["predictions"] * (not uploaded_forecast)],
    )
    sources = (*get_layer_tables("bronze"), "community_areas", "predictions")
    tables.open(
        [
            source
            for source in sources
            if any(source in (name, *MODELS[name].inputs) for name in names)
        ]
    )
    return tables


def _get_tables_to_check(tables: Tables) -> dict[str, DataFrame]:
    """Return the tables to run quality checks on, skipping the trip label join because no check uses it."""
    return {
        name: tables["clean_trips" if name == "silver_trips" else name]
        for name in checks.CHECKED_TABLES
    }


def build_warehouse(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    resume: bool = False,
    last_layer: str = "report",
    uploaded_forecast: bool = False,
) -> DataFrame:
    """Build every layer through ``last_layer`` and report each table's outcome and stored row count.

    Each completed table records its build ID. With ``resume``, tables from the most recently started
    build in ``output_dir`` are kept; partially written tables and those from older builds are replaced.
    Once gold is built, the quality checks run and their results are stored, but failures are
    non-blocking. The forecast dashboard uses the ``prediction_runs`` input or, with
    ``uploaded_forecast``, the predictions most recently uploaded to this warehouse.
    """
    layers = list(LAYER_STEPS)[: list(LAYER_STEPS).index(last_layer) + 1]
    tables = _prepare_rebuild(
        spark, input_dir, output_dir, get_layer_tables(*LAYER_STEPS), uploaded_forecast
    )
    build_id = _resolve_build_id(spark, input_dir, output_dir, resume)

    outcomes = {}
    for step in get_layer_steps(*layers):
        for name in step:
            table = stored_table(spark, output_dir, name)
            outcomes[name] = (
                "kept" if table.record().get("build_id") == build_id else "built"
            )
            if outcomes[name] == "kept":
                tables.adopt(name, table)
        tables.publish(
            [name for name in step if outcomes[name] == "built"],
            output_dir,
            build_id=build_id,
        )
    post_build_tasks = [lambda: report_tables(spark, output_dir, outcomes)]
    if "gold" in layers:
        post_build_tasks.append(
            lambda: checks.run_and_store_checks(
                _get_tables_to_check(tables), output_dir
            )
        )
    return run_concurrently(spark, *post_build_tasks)[0]


def warehouse_full_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all 21 bronze, silver, gold and report tables, and return their row counts."""
    return build_warehouse(spark, data_dir, resolve_output_dir(spark, output_dir)).drop(
        "outcome"
    )


def warehouse_build_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resume the interrupted build in ``output_dir``, skipping the tables it already completed."""
    return build_warehouse(
        spark, data_dir, resolve_output_dir(spark, output_dir), resume=True
    )


def _build_with_quality_gate(
    tables: Tables,
    warehouse_dir: str,
    ungated_layers: Collection[str],
    gated_layers: Collection[str],
) -> tuple[DataFrame, int]:
    """Publish ``ungated_layers``, run the quality checks, and publish ``gated_layers`` only if all pass.

    Returns the check results and the number of failures. ``vehicle_activity_day`` is staged and
    checked outside the gold layer, so a blocked run leaves all existing gold tables unchanged.
    """
    for step in get_layer_steps(*ungated_layers):
        tables.publish(step, warehouse_dir)
    tables.use("vehicle_activity_day", staged(tables["vehicle_activity_day"]))
    results = materialize(
        checks.run_and_store_checks(_get_tables_to_check(tables), warehouse_dir)
    )
    failed_checks = [row.check_name for row in results.filter(~col("passed")).collect()]
    if failed_checks:
        log.warning(
            "%s held back by: %s", " and ".join(gated_layers), ", ".join(failed_checks)
        )
    else:
        for step in get_layer_steps(*gated_layers):
            tables.publish(step, warehouse_dir)
    return results, len(failed_checks)


def quality_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all 14 quality checks, and publish the gold layer only if all pass.

    Silver is always rebuilt from the inputs in ``data_dir``, falling back to the bronze table for any
    missing input, so the gate never validates stale output from an earlier run.
    """
    available_inputs = [
        name
        for name in get_layer_tables("bronze")
        if files.exists(spark, input_path(data_dir, name))
    ]
    tables = _prepare_rebuild(
        spark,
        data_dir,
        data_dir,
        [*available_inputs, *get_layer_tables("silver", "gold")],
    )
    results, failures = _build_with_quality_gate(
        tables, resolve_output_dir(spark, output_dir), ["silver"], ["gold"]
    )
    return results.withColumn("gold_released", lit(not failures))


def warehouse_gated_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild bronze and silver, then rebuild the gold and report layers only if all 14 quality checks pass.

    Otherwise dashboards keep the last known good tables. Each table is reported as 'published' or 'held'.
    """
    warehouse_dir = resolve_output_dir(spark, output_dir)
    gated_layers = ["gold", "report"]
    tables = _prepare_rebuild(
        spark, data_dir, warehouse_dir, get_layer_tables(*LAYER_STEPS)
    )
    _, failures = _build_with_quality_gate(
        tables, warehouse_dir, ["bronze", "silver"], gated_layers
    )
    outcomes = dict.fromkeys(get_layer_tables(*LAYER_STEPS), "published")
    if failures:
        outcomes |= dict.fromkeys(get_layer_tables(*gated_layers), "held")
    return report_tables(spark, warehouse_dir, outcomes).withColumn(
        "failed_checks", lit(failures)
    )


def warehouse_weather_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload the weather data and rebuild only its downstream tables, reusing the stored trips.

    Only ``raw_weather`` and ``prediction_runs`` are read from ``data_dir``. The weather checks are rerun,
    but failures are non-blocking. If any table is missing or incomplete, the warehouse is built first.
    """
    warehouse_dir = resolve_output_dir(spark, output_dir)
    names = get_layer_tables(*LAYER_STEPS)
    if not all(
        stored_table(spark, warehouse_dir, name).is_complete() for name in names
    ):
        build_warehouse(spark, data_dir, warehouse_dir, resume=True)
    stale_tables = [name for name in names if depends_on(name, "raw_weather")]
    outcomes = dict.fromkeys(names, "kept") | dict.fromkeys(stale_tables, "rebuilt")
    counts_before = report_tables(spark, warehouse_dir, outcomes).withColumnRenamed(
        "row_count", "rows_before"
    )

    tables = _prepare_rebuild(spark, data_dir, warehouse_dir, stale_tables)
    for step in get_layer_steps(*LAYER_STEPS):
        tables.publish([name for name in step if name in stale_tables], warehouse_dir)
    checks.run_and_store_checks(tables.open(["silver_weather"]), warehouse_dir)
    return counts_before.join(
        report_tables(spark, warehouse_dir, outcomes),
        ["table_name", "layer", "outcome"],
    )
