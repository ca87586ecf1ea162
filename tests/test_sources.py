"""Tests for schema validation, stored tables and the shared checkpoint directory."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tests.support import (
    DAILY_PARTITION_CONF,
    create_arrow_table,
    assert_same_rows,
    list_data_files,
    settings,
    make_trip,
    write_inputs,
)
from tripflow.plans import tables
from tripflow.sources import files, scratch
from tripflow.sources.inputs import SchemaMismatchError, read_input
from tripflow.sources.key_index import KeyIndex, build_index_entries
from tripflow.sources.schemas import INPUT_SCHEMAS
from tripflow.sources.stored import IncompleteTableError, StoredTable

JANUARY, FEBRUARY, MARCH = (date(2023, month, 1) for month in (1, 2, 3))


def create_dated_df(spark, rows):
    return spark.createDataFrame(rows, "id int, day date")


def assert_table_rows(table: StoredTable, expected: list[tuple]) -> None:
    """Assert that both ``StoredTable.read`` and a plain Parquet read return exactly the expected rows."""
    assert_same_rows(table.read().collect(), expected)
    assert_same_rows(
        table.spark.read.parquet(table.path).select("id", "day").collect(), expected
    )


@pytest.mark.parametrize("fault", ["missing", "retyped"])
def test_landing_rejects_schema_mismatch_and_preserves_existing_table(
    spark, tmp_path, fault
):
    data_dir = write_inputs(
        tmp_path / "in", raw_taxi_trips=[make_trip("a"), make_trip("a")]
    )
    tables.bronze_trips_landing(spark, data_dir, tmp_path / "out")
    assert tables.bronze_trips_landing(spark, data_dir, tmp_path / "out").count() == 2
    files_before = list_data_files(tmp_path / "out")

    source = create_arrow_table("raw_taxi_trips", [make_trip("b")]).drop_columns("tips")
    if fault == "retyped":
        source = source.append_column("tips", [["2"]])
    pq.write_table(source, f"{data_dir}/raw_taxi_trips.parquet")
    with pytest.raises(SchemaMismatchError, match="tips"):
        tables.bronze_trips_landing(spark, data_dir, tmp_path / "out")
    assert list_data_files(tmp_path / "out") == files_before


def test_missing_community_areas_fall_back_to_defaults(spark, tmp_path):
    areas_df = read_input(spark, tmp_path, "community_areas")
    names = dict(areas_df.collect())
    assert (
        areas_df.schema.simpleString()
        == INPUT_SCHEMAS["community_areas"].simpleString()
    )
    assert (len(names), names[1], names[32], names[77]) == (
        77,
        "Rogers Park",
        "The Loop",
        "Edgewater",
    )


def test_replace_overwrites_whole_table_in_dynamic_overwrite_mode(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table"), "day")
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        table.replace(create_dated_df(spark, [(1, JANUARY)]))
        assert_table_rows(
            table.replace(create_dated_df(spark, [(2, MARCH)])), [(2, MARCH)]
        )
        assert_table_rows(table.replace(create_dated_df(spark, [])), [])


def test_partition_overwrite_can_empty_one_partition_and_preserves_others(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path / "table"), "day")
    table.replace(create_dated_df(spark, [(1, JANUARY), (2, FEBRUARY), (3, MARCH)]))
    january_files = {
        path for path in list_data_files(table.path) if "=2023-01" in str(path)
    }

    table.replace_parts(
        create_dated_df(spark, [(4, MARCH)]), table.parts_of([FEBRUARY, MARCH])
    )
    assert_table_rows(table, [(1, JANUARY), (4, MARCH)])
    table.replace_dates(table.scan_dates([MARCH]).filter("id < 0"), [MARCH])
    assert_table_rows(table, [(1, JANUARY)])
    assert january_files and january_files <= list_data_files(table.path)


def test_table_keeps_original_partition_granularity(spark, tmp_path):
    next_day = date(2023, 1, 2)
    with settings(spark, DAILY_PARTITION_CONF):
        table = StoredTable(spark, str(tmp_path), "day").replace(
            create_dated_df(spark, [(1, JANUARY), (2, next_day)])
        )
    table.replace_dates(create_dated_df(spark, [(3, next_day)]), [next_day])
    assert table.parts() == {"2023-01-01", "2023-01-02"}
    assert_table_rows(table, [(1, JANUARY), (3, next_day)])


@pytest.mark.parametrize("date_column", ["day", None])
def test_failed_write_leaves_existing_rows_readable(spark, tmp_path, date_column):
    table = StoredTable(spark, str(tmp_path / "table"), date_column).replace(
        create_dated_df(spark, [(1, JANUARY)])
    )
    failing_df = create_dated_df(spark, [(2, JANUARY), (3, JANUARY)]).filter(
        assert_true(col("id") == 2).isNull()
    )
    with pytest.raises(PySparkException):
        table.replace_dates(failing_df, [JANUARY], "day")
    assert_table_rows(table, [(1, JANUARY)])
    with pytest.raises(PySparkException):
        table.replace(failing_df, by_part_already=True)
    assert_table_rows(table, [(1, JANUARY)])

    new_table = StoredTable(spark, str(tmp_path / "new"), date_column)
    with pytest.raises(PySparkException):
        new_table.replace(failing_df)
    with pytest.raises(IncompleteTableError):
        new_table.read()


def test_read_detects_partition_missing_after_interrupted_commit(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table"), "day").replace(
        create_dated_df(spark, [(1, JANUARY)])
    )
    # Simulate a crash that leaves the new March partition in Spark's staging directory.
    table.note(parts=["2023-01", "2023-03"])
    with pytest.raises(IncompleteTableError, match="2023-03"):
        table.read()
    assert table.replace(create_dated_df(spark, [(1, JANUARY)])).read().count() == 1


def test_metadata_is_readable_after_interrupted_write(spark, tmp_path):
    files.write_metadata(spark, str(tmp_path / "note.json"), {"a": 1})
    (tmp_path / "note.json").write_text("")
    assert files.read_metadata(spark, str(tmp_path / "note.json")) == {"a": 1}


def test_key_index_returns_dates_for_requested_keys(spark, tmp_path):
    index = KeyIndex(spark, str(tmp_path))
    index.replace(
        build_index_entries(
            create_dated_df(
                spark, [(n, JANUARY) for n in range(50)] + [(50, FEBRUARY)]
            ),
            "id",
            "day",
        )
    )
    index.append(
        build_index_entries(create_dated_df(spark, [(50, MARCH)]), "id", "day")
    )
    assert index.dates_for(create_dated_df(spark, [(50, None), (99, None)]), "id") == {
        FEBRUARY,
        MARCH,
    }


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: "elsewhere")
    cluster_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "shared"}
    )
    assert scratch.ensure_checkpoint_dir(cluster_session) == "shared"
    assert scratch.create_run_dir(spark).startswith(
        scratch.ensure_checkpoint_dir(spark)
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
