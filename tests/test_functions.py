"""Edge-case tests for column expressions."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest

from tests.support import assert_same_rows, settings
from tripflow.functions import clock, text
from tripflow.functions.geo import parse_point
from tripflow.sources.delimited import read_csv, write_csv


def apply(spark, column_fn, values: list, data_type: str = "string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn("value")).collect()]


@pytest.mark.parametrize(
    "session_zone", ["UTC", "America/Chicago", "Australia/Lord_Howe"]
)
def test_to_wall_clock_ignores_session_time_zone(spark, session_zone):
    timestamps = [
        datetime(2023, 1, 1) + timedelta(minutes=30 * step, microseconds=-1)
        for step in range(48 * 365)
    ]
    chicago = ZoneInfo("America/Chicago")
    expected = [
        ts.replace(tzinfo=timezone.utc).astimezone(chicago).replace(tzinfo=None)
        for ts in timestamps
    ]
    with settings(spark, {"spark.sql.session.timeZone": session_zone}):
        assert (
            apply(
                spark,
                lambda utc: clock.to_wall_clock(utc, chicago.key),
                timestamps,
                "timestamp_ntz",
            )
            == expected
        )


def test_parse_date_accepts_only_valid_iso_dates(spark):
    texts = [
        "2024-02-29",
        "2023-02-29",
        "2023-2-28",
        "2023",
        "2023-02-28 ",
        "2023-02-28T00:00",
        "２０２３-02-28",
        None,
    ]
    assert apply(spark, clock.parse_date, texts) == [date(2024, 2, 29)] + [None] * 7
    assert apply(spark, clock.parse_leading_date, texts[4:6]) == [date(2023, 2, 28)] * 2


def test_parse_point(spark):
    points = {"POINT (-87.5 41.25)": (-87.5, 41.25), "POINT(8 -.5)": (8.0, -0.5)}
    invalid = [
        "POINT (1)",
        "POINT (1 2 3)",
        "POINT  (1 2)",
        "POINT (1 2)\n",
        "POINT (1.2.3 4)",
        "POINT (NaN 1)",
        None,
    ]
    assert apply(spark, parse_point, [*points, *invalid]) == [
        *points.values(),
        *[None] * len(invalid),
    ]


def test_whitespace_handling_matches_python(spark):
    texts = [f"{c}a{c}{c}b{c}c {c}" for c in map(chr, range(0x3100))]
    assert apply(spark, text.strip, texts) == [value.strip() for value in texts]
    assert apply(spark, text.squeeze, texts) == [
        " ".join(value.split()) for value in texts
    ]


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(0)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "a",
        "é",
        "🚕",
        "\ufeff",
        "\x00",
        "\u2028",
    ]
    rows = [
        tuple("".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(2))
        for _ in range(3000)
    ]
    rows += [("first", "second"), ("x" * 2_000_000, "y")]
    df = spark.createDataFrame(rows, "first string, second string")
    write_csv(df, str(tmp_path / "csv"), free_text=True)
    assert_same_rows(
        read_csv(spark, str(tmp_path / "csv"), df.schema, free_text=True).collect(),
        rows,
    )
