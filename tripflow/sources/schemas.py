"""Schema definitions for all inputs. Timestamps are timezone-naive and represent UTC."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRIPS_SCHEMA = build_schema(
    unique_key=TEXT,
    taxi_id=TEXT,
    trip_start_timestamp=TIMESTAMP,
    trip_end_timestamp=TIMESTAMP,
    trip_seconds=LONG,
    trip_miles=DOUBLE,
    fare=DOUBLE,
    tips=DOUBLE,
    tolls=DOUBLE,
    extras=DOUBLE,
    trip_total=DOUBLE,
    payment_type=TEXT,
    company=TEXT,
    pickup_census_tract=LONG,
    dropoff_census_tract=LONG,
    pickup_community_area=LONG,
    dropoff_community_area=LONG,
    pickup_latitude=DOUBLE,
    pickup_longitude=DOUBLE,
    pickup_location=TEXT,
    dropoff_latitude=DOUBLE,
    dropoff_longitude=DOUBLE,
    dropoff_location=TEXT,
)

WEATHER_MEASURES = (
    "temperature_max",
    "temperature_min",
    "temperature_mean",
    "precipitation_mm",
    "snowfall_cm",
    "wind_speed_kmh",
)

PREDICTION_RUNS_SCHEMA = build_schema(
    run_id=LONG, trip_date=TEXT, total_trips=LONG, predicted_total_trips=DOUBLE
)

INPUT_SCHEMAS = {
    "raw_taxi_trips": TRIPS_SCHEMA,
    "late_taxi_trips": TRIPS_SCHEMA,
    "raw_weather": build_schema(
        weather_date=TEXT, **dict.fromkeys(WEATHER_MEASURES, DOUBLE)
    ),
    "raw_holidays": build_schema(holiday_date=TEXT, holiday_name=TEXT, country=TEXT),
    "community_areas": build_schema(community_area_id=LONG, community_area_name=TEXT),
    "weather_responses": build_schema(
        response_id=LONG, fetched_at=TIMESTAMP, http_status=INT, body=TEXT
    ),
    "holiday_responses": build_schema(
        response_id=LONG, request_year=INT, http_status=INT, body=TEXT
    ),
    "prediction_runs": PREDICTION_RUNS_SCHEMA,
    "search_pages": build_schema(
        search_id=LONG, search_query=TEXT, searched_at=TIMESTAMP, html=TEXT
    ),
    "fetched_pages": build_schema(
        fetch_id=LONG,
        url=TEXT,
        final_url=TEXT,
        fetched_at=TIMESTAMP,
        cached=FLAG,
        robots_allowed=FLAG,
        http_status=INT,
        content_type=TEXT,
        html=TEXT,
    ),
    "source_rules": build_schema(
        rule_id=LONG, needle=TEXT, category=TEXT, authority=TEXT
    ),
}
