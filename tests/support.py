"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest import mock
from zoneinfo import ZoneInfo

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tripflow import plain_sql
from tripflow.operators.dedup import PREFILTER_LIMIT_SETTING
from tripflow.operators.joins import BROADCAST_LIMIT_SETTING
from tripflow.plans.build import LAYER_STEPS, get_layer_tables
from tripflow.plans.catalog import stored_table
from tripflow.sources.schemas import INPUT_SCHEMAS
from tripflow.sources.stored import PERIOD_SETTING, StoredTable

# Force small test tables to use the same query plans as large tables.
LARGE_TABLE_CONF = {
    PREFILTER_LIMIT_SETTING: 0,
    BROADCAST_LIMIT_SETTING: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

# Partition by day to match the table layout used on a cluster.
DAILY_PARTITION_CONF = {PERIOD_SETTING: "day"}


def local_to_utc(local_time: str) -> datetime:
    """Convert a Chicago local time to the naive UTC timestamp used in storage."""
    localized = datetime.fromisoformat(local_time).replace(
        tzinfo=ZoneInfo("America/Chicago")
    )
    return localized.astimezone(timezone.utc).replace(tzinfo=None)


def make_trip(
    key: str,
    local_start: str = "2023-03-01 08:00",
    seconds: int = 600,
    **overrides: object,
) -> dict:
    """Build a typical raw trip record at 18 mph, then apply ``overrides``."""
    start = local_to_utc(local_start)
    return {
        "unique_key": key,
        "taxi_id": "taxi",
        "trip_start_timestamp": start,
        "trip_end_timestamp": start + timedelta(seconds=max(seconds, 0)),
        "trip_seconds": seconds,
        "trip_miles": round(abs(seconds) / 200, 1),
        "fare": 10.0,
        "tips": 2.0,
        "trip_total": 12.0,
        "payment_type": "Cash",
        "company": "Blue",
        **overrides,
    }


def make_weather_day(date: str | None, **overrides: object) -> dict:
    temperatures = {
        "temperature_max": 9.0,
        "temperature_min": 1.0,
        "temperature_mean": 5.0,
    }
    return {
        "weather_date": date,
        **temperatures,
        "precipitation_mm": 0.0,
        "snowfall_cm": 0.0,
        **overrides,
    }


def make_holiday(
    date: str | None, name: str | None = "Founders Day", country: str = "US"
) -> dict:
    return {"holiday_date": date, "holiday_name": name, "country": country}


def create_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), schema=to_arrow_schema(INPUT_SCHEMAS[name]))


def create_input_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of input table ``name``. Missing columns are null."""
    return spark.createDataFrame(create_arrow_table(name, rows), INPUT_SCHEMAS[name])


def write_inputs(data_dir: Path, **inputs: Iterable[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, inputs.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def run_sql(name: str, data_dir: str, with_late_trips: bool = False) -> pa.Table:
    """Run the reference SQL query ``name`` in DuckDB against the inputs in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in INPUT_SCHEMAS:
            sources = (
                [table, "late_taxi_trips"]
                if with_late_trips and table == "raw_taxi_trips"
                else [table]
            )
            conn.read_parquet(
                [f"{data_dir}/{source}.parquet" for source in sources]
            ).create_view(table)
        return conn.sql(plain_sql.build_standalone_query(name)).to_arrow_table()


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(rows: Iterable[Sequence]) -> list[Sequence]:
    def sort_key(row: Sequence) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            round(value, 5) for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, counting duplicates. Floats use a tolerance because summation order varies."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(a, float) and isinstance(b, float)
            assert (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
                if both_floats
                else a == b
            ), (actual_row, expected_row)


def assert_matches_table(df: DataFrame, expected: pa.Table) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the expected Arrow table."""
    actual = df.toArrow()
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(as_tuples(actual), as_tuples(expected))


def assert_warehouse_matches_sql(
    spark: SparkSession, warehouse: str, data_dir: str, with_late_trips=False
) -> None:
    for name in get_layer_tables(*LAYER_STEPS):
        if name in plain_sql.definitions():
            stored_df = (
                stored_table(spark, warehouse, name).read().drop("pickup_geography")
            )
            assert_matches_table(stored_df, run_sql(name, data_dir, with_late_trips))


def list_data_files(directory: Path | str) -> set[Path]:
    """List Parquet files recursively. Spark generates new file names on each write, so an equal set means no rewrite."""
    return set(Path(directory).rglob("*.parquet"))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def written_plans() -> Iterator[dict[str, str]]:
    """Capture the physical plan of the last write to each stored table, keyed by table name."""
    plans, original_write = {}, StoredTable._write

    def capture_plan_and_write(
        table: StoredTable, df: DataFrame, mode: str
    ) -> set[str]:
        plans[Path(table.path).name] = (
            df._jdf.queryExecution().executedPlan().toString()
        )
        return original_write(table, df, mode)

    with mock.patch.object(StoredTable, "_write", capture_plan_and_write):
        yield plans


@contextmanager
def outage_at(name: str) -> Iterator[None]:
    """Inject a task failure into every write to the stored table ``name`` and assert that the block raises it."""
    original_write = StoredTable._write

    def write_with_failure(table: StoredTable, df: DataFrame, mode: str) -> set[str]:
        is_target = Path(table.path).name == name
        return original_write(
            table,
            (
                df.where("assert_true(rand() < 0, 'made-up outage') IS NULL")
                if is_target
                else df
            ),
            mode,
        )

    with mock.patch.object(StoredTable, "_write", write_with_failure), pytest.raises(
        Exception, match="made-up outage"
    ):
        yield


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
