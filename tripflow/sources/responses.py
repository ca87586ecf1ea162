"""Parse saved weather and holiday API responses into rows.

Each response is accepted or rejected in full, because a partially parsed, truncated response
would look like a complete one with fewer days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    inline,
    json_array_length,
    lit,
    posexplode,
)

from tripflow.functions.logic import all_of, first_matching_label

# Maps the parallel arrays under `daily` in a weather response to output column names.
WEATHER_FIELD_MAPPING = {
    "time": "weather_date",
    "temperature_2m_max": "temperature_max",
    "temperature_2m_min": "temperature_min",
    "temperature_2m_mean": "temperature_mean",
    "precipitation_sum": "precipitation_mm",
    "snowfall_sum": "snowfall_cm",
    "wind_speed_10m_max": "wind_speed_kmh",
}

# Maps the fields of a holiday response entry to output column names.
HOLIDAY_FIELD_MAPPING = {
    "date": "holiday_date",
    "localName": "holiday_name",
    "countryCode": "country",
}

_DAILY_FIELDS_DDL = ", ".join(
    f"`{name}`: array<{'string' if name == 'time' else 'double'}>"
    for name in WEATHER_FIELD_MAPPING
)
WEATHER_BODY_SCHEMA = f"struct<daily: struct<{_DAILY_FIELDS_DDL}>>"
HOLIDAY_BODY_SCHEMA = (
    f"array<struct<{', '.join(f'`{name}`: string' for name in HOLIDAY_FIELD_MAPPING)}>>"
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _parse_and_validate(
    responses_df: DataFrame, body_schema: str, is_complete: Column
) -> DataFrame:
    """Parse ``body`` and add a ``problem`` column with the reject reason, or null for a valid response.

    The body is wrapped in a JSON envelope because, at the top level, Spark's parser ignores trailing
    text and coerces a single object to a one-element array. A malformed body could escape the envelope,
    but not an array as well, so it must also parse as a one-element array when wrapped in brackets.
    """
    envelope = concat(lit('{"body":'), "body", lit(',"closed":true}'))
    parsed = from_json(
        envelope,
        f"body {body_schema}, closed boolean, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    reject_reason = first_matching_label(
        {
            "NO_ANSWER": col("http_status").isNull(),
            "ERROR_STATUS": ~col("http_status").between(200, 299),
            "MALFORMED_BODY": col("corrupt").isNotNull()
            | col("closed").isNull()
            | ~col("is_one_value"),
            "INCOMPLETE_BODY": ~coalesce(is_complete, lit(False)),
        }
    )
    is_one_value = (
        json_array_length(concat(lit("["), "body", lit("]")))
        .eqNullSafe(1)
        .alias("is_one_value")
    )
    return responses_df.select(
        "response_id", "http_status", is_one_value, inline(array(parsed))
    ).select("response_id", "http_status", "body", reject_reason.alias("problem"))


def _explode_valid_responses(
    judged: DataFrame, entries: Column, index_col: str, field_mapping: dict[str, str]
) -> DataFrame:
    return (
        judged.filter(col("problem").isNull())
        .select("response_id", posexplode(entries).alias(index_col, "entry"))
        .select(
            "response_id",
            index_col,
            *[col("entry")[field].alias(name) for field, name in field_mapping.items()],
        )
    )


def validate_weather_responses(responses_df: DataFrame) -> DataFrame:
    """Parse weather responses and check that all seven daily arrays are present and of equal length."""
    num_days, *other_lengths = [
        array_size(col("body.daily")[name]) for name in WEATHER_FIELD_MAPPING
    ]
    return _parse_and_validate(
        responses_df,
        WEATHER_BODY_SCHEMA,
        all_of(length == num_days for length in other_lengths),
    )


def weather_rows(judged: DataFrame) -> DataFrame:
    """Zip and explode the parallel arrays of valid responses into one row per day."""
    daily_arrays_df = judged.select("response_id", "problem", "body.daily.*")
    return _explode_valid_responses(
        daily_arrays_df,
        arrays_zip(*WEATHER_FIELD_MAPPING),
        "day_index",
        WEATHER_FIELD_MAPPING,
    )


def validate_holiday_responses(responses_df: DataFrame) -> DataFrame:
    """Parse holiday responses and check that each body is an array of objects."""
    return _parse_and_validate(
        responses_df,
        HOLIDAY_BODY_SCHEMA,
        forall("body", lambda entry: entry.isNotNull()),
    )


def holiday_rows(judged: DataFrame) -> DataFrame:
    return _explode_valid_responses(
        judged, col("body"), "entry_index", HOLIDAY_FIELD_MAPPING
    )


def get_rejected_responses(judged: DataFrame) -> DataFrame:
    """Return the responses that failed validation, with the reject reason in ``problem``."""
    return judged.filter(col("problem").isNotNull()).drop("body")
