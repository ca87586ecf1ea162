"""Tests for ingesting saved JSON responses, using Python's JSON parser as the reference."""

from __future__ import annotations

import json

import pytest

from tests.support import assert_same_rows, read_rows, write_inputs
from tripflow.plans import ingest, tables
from tripflow.sources.responses import HOLIDAY_FIELD_MAPPING, WEATHER_FIELD_MAPPING
from tripflow.sources.stored import PARTITION_COLUMN


def make_weather_body(**overrides: object) -> str:
    daily = (
        {name: [1, 2.5] for name in WEATHER_FIELD_MAPPING}
        | {"time": ["2023-01-01", "2023-01-02"]}
        | overrides
    )
    return json.dumps(
        {
            "site": {"daily": 1},
            "daily": {k: v for k, v in daily.items() if v != "absent"},
        },
        indent=1,
    )


# Synthetic responses, most of them deliberately invalid: (HTTP status, body, expected error code).
WEATHER_CASES = [
    (200, make_weather_body(), None),
    (
        299,
        f" {make_weather_body(extra=[1], snowfall_sum=[None, -1e-3], time=[None, 'soon'])}\n",
        None,
    ),
    (200, make_weather_body(**dict.fromkeys(WEATHER_FIELD_MAPPING, [])), None),
    (None, make_weather_body(), "NO_ANSWER"),
    (300, make_weather_body(), "ERROR_STATUS"),
    (200, None, "MALFORMED_BODY"),
    (200, "", "MALFORMED_BODY"),
    (200, make_weather_body()[:-1], "MALFORMED_BODY"),
    (200, make_weather_body() + "}", "MALFORMED_BODY"),
    (200, make_weather_body() * 2, "MALFORMED_BODY"),
    (200, make_weather_body() + ',"x":1', "MALFORMED_BODY"),
    (200, 'null,"body":' + make_weather_body(), "MALFORMED_BODY"),
    (200, make_weather_body() + ',"closed":true} junk', "MALFORMED_BODY"),
    (200, make_weather_body() + "] junk", "MALFORMED_BODY"),
    (200, f"[{make_weather_body()}]", "MALFORMED_BODY"),
    (200, make_weather_body().replace('"', "'"), "MALFORMED_BODY"),
    (200, make_weather_body(snowfall_sum=[1, "2"]), "MALFORMED_BODY"),
    (200, make_weather_body(snowfall_sum=[1, "NaN"]), "MALFORMED_BODY"),
    (200, make_weather_body(snowfall_sum=[1, ""]), "MALFORMED_BODY"),
    (200, make_weather_body(snowfall_sum=[1, True]), "MALFORMED_BODY"),
    (200, make_weather_body(snowfall_sum=3), "MALFORMED_BODY"),
    (200, make_weather_body(snowfall_sum=[1]), "INCOMPLETE_BODY"),
    (200, make_weather_body(snowfall_sum=None), "INCOMPLETE_BODY"),
    (200, make_weather_body(time="absent"), "INCOMPLETE_BODY"),
    (200, "null", "INCOMPLETE_BODY"),
]
HOLIDAY_CASES = [
    (
        200,
        r'[{"date": "2023-01-01", "localName": " Fête \"A\"\n", "countryCode": "XA", "x": [1]}, {}]',
        None,
    ),
    (200, '[{"date": null, "localname": "other member", "localName": ""}]', None),
    (200, "[]", None),
    (404, "[{}]", "ERROR_STATUS"),
    (200, '{"date": "2023-01-01"}', "MALFORMED_BODY"),
    (200, '[{"date": "2023-01-01"}', "MALFORMED_BODY"),
    (200, "[{}] trailing", "MALFORMED_BODY"),
    (200, '[{}],"x":1', "MALFORMED_BODY"),
    (200, "[{}, 1]", "MALFORMED_BODY"),
    (200, "[[{}]]", "MALFORMED_BODY"),
    (200, "[{}, null]", "INCOMPLETE_BODY"),
]


def parse_response(response: dict) -> object:
    try:
        return (
            json.loads(response["body"])
            if response["http_status"] in range(200, 300)
            else None
        )
    except (TypeError, ValueError):
        return None


def weather_by_hand(response: dict) -> list[tuple]:
    try:
        days = list(
            zip(
                *(
                    parse_response(response)["daily"][name]
                    for name in WEATHER_FIELD_MAPPING
                ),
                strict=True,
            )
        )
    except (TypeError, KeyError, ValueError):
        return []
    is_numeric = all(
        type(value) in (int, float, type(None)) for day in days for value in day[1:]
    )
    return (
        [(day[0], *(v if v is None else float(v) for v in day[1:])) for day in days]
        if is_numeric
        else []
    )


def holidays_by_hand(response: dict) -> list[tuple]:
    entries = parse_response(response)
    is_valid = isinstance(entries, list) and all(
        isinstance(entry, dict) for entry in entries
    )
    return (
        [tuple(map(entry.get, HOLIDAY_FIELD_MAPPING)) for entry in entries]
        if is_valid
        else []
    )


INGEST_CASES = [
    (
        ingest.weather_ingest,
        "weather_responses",
        weather_by_hand,
        WEATHER_CASES,
        "raw_weather",
    ),
    (
        ingest.holiday_ingest,
        "holiday_responses",
        holidays_by_hand,
        HOLIDAY_CASES,
        "raw_holidays",
    ),
]


def expected_rows(data_dir: str, source: str, reference_parser) -> list[tuple]:
    responses = read_rows(data_dir, source)
    return [
        (response["response_id"], index, *row)
        for response in responses
        for index, row in enumerate(reference_parser(response))
    ]


@pytest.mark.parametrize(
    "job, source, by_hand, cases, table", INGEST_CASES, ids=["weather", "holidays"]
)
class TestLoad:
    def test_sample_matches_reference(
        self, spark, sample_dir, job, source, by_hand, cases, table
    ):
        assert_same_rows(
            job(spark, sample_dir).collect(), expected_rows(sample_dir, source, by_hand)
        )

    def test_invalid_responses_are_quarantined(
        self, spark, tmp_path, job, source, by_hand, cases, table
    ):
        responses = [
            {"response_id": n, "http_status": case[0], "body": case[1]}
            for n, case in enumerate(cases)
        ]
        data_dir = write_inputs(tmp_path / "in", **{source: responses})
        job(spark, data_dir, tmp_path / "out")
        assert_same_rows(
            job(spark, data_dir, tmp_path / "out").collect(),
            expected_rows(data_dir, source, by_hand),
        )

        quarantined = (
            spark.read.parquet(str(tmp_path / "out" / "quarantine" / table))
            .drop(PARTITION_COLUMN)
            .collect()
        )
        assert_same_rows(
            quarantined,
            [(n, status, error) for n, (status, _, error) in enumerate(cases) if error],
        )


def test_silver_weather_is_built_from_ingested_responses(spark, tmp_path):
    response = {
        "response_id": 1,
        "http_status": 200,
        "body": make_weather_body(snowfall_sum=[0, 3]),
    }
    ingest.weather_ingest(
        spark,
        write_inputs(tmp_path / "in", weather_responses=[response]),
        tmp_path / "out",
    )
    silver_df = tables.silver_weather(spark, tmp_path / "out", tmp_path / "out")
    assert sorted(row.weather_type for row in silver_df.collect()) == ["Rain", "Snow"]
