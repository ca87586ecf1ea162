"""Silver layer: typed, deduplicated rows, with anomalies flagged rather than dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    dayofmonth,
    dayofweek,
    hour,
    lit,
    lpad,
    month,
    right,
    when,
    year,
)

from tripflow import rules
from tripflow.functions.clock import add_seconds, parse_date, to_wall_clock
from tripflow.functions.logic import first_matching_label
from tripflow.operators.codes import try_encoded_broadcast_join
from tripflow.operators.dedup import deduplicate_by_key
from tripflow.operators.joins import (
    broadcast_if_small,
    checkpoint_and_measure,
    join_null_safe,
)
from tripflow.operators.numbering import rank_lookup
from tripflow.sources.schemas import TRIPS_SCHEMA, WEATHER_MEASURES

TRIP_KEY = "unique_key"

# Keep the version of each trip with the earliest start, using all other columns as tiebreakers.
DEDUP_ORDER = (
    "trip_start_timestamp",
    *(c for c in TRIPS_SCHEMA.names if c not in (TRIP_KEY, "trip_start_timestamp")),
)

METER_COLUMNS = (
    "trip_seconds",
    "trip_miles",
    "fare",
    "tips",
    "tolls",
    "extras",
    "trip_total",
)
LOCATION_COLUMNS = tuple(
    c for c in TRIPS_SCHEMA.names if c.startswith(("pickup_", "dropoff_"))
)

UNKNOWN_TAXI = "Unknown Taxi"
LABEL_DIGITS = 4
LABEL_COLUMNS = ("company", "taxi_id", "taxi_label")


def deduplicate(raw_trips: DataFrame, reused: bool = False) -> DataFrame:
    """Return the first version of each trip by ``DEDUP_ORDER``, whether or not it is valid."""
    return deduplicate_by_key(raw_trips, TRIP_KEY, DEDUP_ORDER, reused)


def local_start() -> Column:
    return to_wall_clock("trip_start_timestamp", rules.LOCAL_ZONE)


def with_local_start(trips: DataFrame) -> DataFrame:
    return trips.withColumn("trip_start_datetime", local_start())


def enrich_trips(trips: DataFrame) -> DataFrame:
    """Add local time and anomaly flags to raw trips."""
    start = col("trip_start_datetime")
    return with_local_start(trips).select(
        TRIP_KEY,
        "taxi_id",
        "trip_start_timestamp",
        "trip_end_timestamp",
        start,
        to_wall_clock("trip_end_timestamp", rules.LOCAL_ZONE).alias(
            "trip_end_datetime"
        ),
        # Reported timestamps are rounded to 15 minutes; the metered duration is not.
        add_seconds(start, "trip_seconds").alias("trip_end_datetime_exact"),
        start.cast("date").alias("trip_date"),
        year(start).alias("trip_year"),
        month(start).alias("trip_month"),
        dayofmonth(start).alias("trip_day"),
        dayofweek(start).alias("trip_day_of_week"),
        hour(start).alias("trip_hour"),
        *METER_COLUMNS,
        "payment_type",
        coalesce("company", lit(rules.UNKNOWN)).alias("company"),
        rules.has_fare_anomaly().alias("fare_anomaly_flag"),
        rules.fare_anomaly_reason().alias("fare_anomaly_reason"),
        rules.is_implausibly_slow().alias("duration_plausibility_flag"),
        rules.duration_reason().alias("duration_plausibility_reason"),
        *LOCATION_COLUMNS,
    )


def clean(winners: DataFrame) -> DataFrame:
    """Drop invalid rows from deduplicated trips and apply :func:`enrich_trips` to the rest.

    Validation runs after deduplication: if the retained version of a key is invalid, the key is
    dropped even when another version is valid.
    """
    return enrich_trips(winners.filter(rules.is_valid_trip()))


def _format_taxi_label(digits: Column) -> Column:
    return when(col("taxi_id").isNull(), UNKNOWN_TAXI).otherwise(
        concat("company", lit(" - Taxi "), digits)
    )


def _assign_taxi_labels(company_taxis: DataFrame) -> DataFrame:
    label = _format_taxi_label(
        lpad(col("taxi_number").cast("string"), LABEL_DIGITS, "0")
    )
    return rank_lookup(company_taxis, "company", ["taxi_id"], "taxi_number").withColumn(
        "taxi_label", label
    )


def number_taxis(trips: DataFrame) -> DataFrame:
    """Number each company's taxis in id order and label them, e.g. 'Blue Cab - Taxi 0007'.

    Only distinct (company, taxi) pairs are ranked, and large fleets are range-partitioned on sampled
    ids. This avoids skew from a busy taxi or a large company, even when its ids are very similar.
    """
    return _assign_taxi_labels(trips.select("company", "taxi_id").distinct())


def label_lookup(trips: DataFrame) -> DataFrame:
    """Build the taxi label lookup, materialized once for joining to a large table."""
    return broadcast_if_small(number_taxis(trips).select(*LABEL_COLUMNS))


def _aggregate_roster(entries: DataFrame) -> DataFrame:
    agg_exprs = F.sum("trips").alias("trips"), F.max("longest_seconds").alias(
        "longest_seconds"
    )
    company_taxis = (
        entries.groupBy("company", "taxi_id").agg(*agg_exprs).filter(col("trips") > 0)
    )
    return _assign_taxi_labels(company_taxis).drop("taxi_number")


def _to_roster_entries(trips: DataFrame, trip_count: Column) -> DataFrame:
    occupied_seconds = when(rules.occupies_vehicle(), col("trip_seconds"))
    return trips.select(
        "company",
        "taxi_id",
        trip_count.alias("trips"),
        occupied_seconds.alias("longest_seconds"),
    )


def build_fleet_roster(trips: DataFrame) -> DataFrame:
    """List each company's taxis with their label, trip count (``trips``) and longest trip (``longest_seconds``)."""
    return _aggregate_roster(_to_roster_entries(trips, lit(1)))


def update_roster(roster: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply signed trip changes to a :func:`build_fleet_roster` result. Deletes never lower ``longest_seconds``."""
    return _aggregate_roster(
        roster.drop("taxi_label").unionByName(_to_roster_entries(changes, col("sign")))
    )


def _get_columns_with_label(trips: DataFrame, after: str) -> list[str]:
    columns = [name for name in trips.columns if name != "taxi_label"]
    columns.insert(columns.index(after) + 1, "taxi_label")
    return columns


def with_taxi_labels(
    trips: DataFrame, labels: DataFrame, after: str = "company"
) -> DataFrame:
    """Set ``taxi_label`` from a lookup or roster, placing it after the column named by ``after``."""
    joined = join_null_safe(
        trips.drop("taxi_label"),
        labels.select(*LABEL_COLUMNS),
        ["company", "taxi_id"],
        "left",
    )
    return joined.select(*_get_columns_with_label(trips, after))


def with_stored_taxi_labels(
    trips: DataFrame, labels: DataFrame, after: str = "company"
) -> DataFrame:
    """Like :func:`with_taxi_labels`, using stored ``labels`` that must cover every company and taxi in ``trips``.

    If the lookup is too large to broadcast, only the labels' numeric suffixes are broadcast, at about
    a quarter of the size. The trips are shuffled only if that is still too large.
    """
    lookup, is_small = checkpoint_and_measure(labels.select(*LABEL_COLUMNS))
    if is_small:
        return with_taxi_labels(trips, broadcast(lookup), after)
    suffixes = lookup.select(
        "company", "taxi_id", right("taxi_label", lit(LABEL_DIGITS)).alias("_digits")
    )
    if (
        joined := try_encoded_broadcast_join(trips, suffixes, ["company", "taxi_id"])
    ) is None:
        return with_taxi_labels(trips, lookup, after)
    label = when(col("_digits").isNotNull(), _format_taxi_label(col("_digits")))
    return joined.withColumn("taxi_label", label).select(
        *_get_columns_with_label(trips, after)
    )


def type_weather(raw_weather: DataFrame) -> DataFrame:
    """Parse the date and classify each row as snow, rain or clear. No rows are dropped."""
    is_raining = col("precipitation_mm") > 0
    is_snowing = col("snowfall_cm") > 0
    return raw_weather.select(
        parse_date("weather_date").alias("weather_date"),
        *WEATHER_MEASURES,
        is_raining.alias("is_raining"),
        is_snowing.alias("is_snowing"),
        first_matching_label(
            {"Snow": is_snowing, "Rain": is_raining}, otherwise="Clear"
        ).alias("weather_type"),
    )


def type_holidays(raw_holidays: DataFrame) -> DataFrame:
    """Parse the date and drop duplicate rows. A date may still have multiple holiday names."""
    typed = raw_holidays.select(
        parse_date("holiday_date").alias("holiday_date"), "holiday_name", "country"
    )
    return typed.distinct().withColumn("is_holiday", lit(True))
