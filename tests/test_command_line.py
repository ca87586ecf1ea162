from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.support import create_arrow_table, make_trip
from tripflow import __main__ as command_line
from tripflow.jobs import JOBS
from tripflow.streaming.trips import read_demand


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(command_line, "get_session", lambda master: spark)


def test_list_describes_every_job(capsys):
    command_line.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, description in lines if description.endswith(".")] == list(
        JOBS
    )


def test_run_writes_output_tables_and_saves_result(
    spark, awkward_dir, tmp_path, capsys
):
    output_dir = f"{tmp_path}/out"
    result_dir = f"{tmp_path}/result"
    command_line.main(
        [
            "run",
            "silver_weather",
            awkward_dir,
            "--output",
            output_dir,
            "--save",
            result_dir,
        ]
    )
    assert "weather_type" in capsys.readouterr().out
    assert (
        spark.read.parquet(result_dir).count()
        == spark.read.parquet(f"{output_dir}/gold/dim_weather").count()
    )
    with pytest.raises(SystemExit):
        command_line.main(
            ["run", "profile_nulls", awkward_dir, "--output", f"{tmp_path}/out"]
        )


def test_watch_processes_existing_input_files(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        create_arrow_table("raw_taxi_trips", [make_trip("a"), make_trip("b")]),
        tmp_path / "inbox" / "first.parquet",
    )
    command_line.main(["watch", "track_demand", f"{tmp_path}/inbox", f"{tmp_path}/out"])
    assert read_demand(spark, f"{tmp_path}/out").first().total_trips == 2
