"""Business rules for trip validity, fare anomalies, duration plausibility and vehicle capacity.

All batch and streaming jobs use the thresholds defined here. The predicates reference raw trip
columns by name and follow SQL null semantics: a comparison with null is never true.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_divide

from tripflow.functions.logic import first_matching_label

LOCAL_ZONE = "America/Chicago"
UNKNOWN = "Unknown"

# A single driver may drive for twelve hours and must then rest for eight.
CAPACITY_SECONDS = 12 * 3600
REST_SECONDS = 8 * 3600

# The assumed day shift as [start hour, end hour), and an earlier variant for sensitivity analysis.
DAYTIME_HOURS = (5, 17)
EARLY_DAYTIME_HOURS = (4, 16)

# A trip at least this long and below this average speed is treated as a meter left running.
SLOW_TRIP_SECONDS = 7200
SLOW_TRIP_MPH = 3

# Labels that dashboards filter on.
OVER_CAPACITY = "Exceeds single-driver legal capacity (multi-driver and/or overwork — indeterminate)"
WITHIN_CAPACITY = "Within single-driver capacity"
TYPICAL_BLOCK = "Single-Driver Block (typical)"
EXTENDED_BLOCK = "Extended / Multi-Driver (ambiguous)"
SHARED_BLOCK = "Shared Vehicle Fleet / Anomaly"


def ends_before_start() -> Column:
    return col("trip_end_timestamp") < col("trip_start_timestamp")


def is_valid_trip() -> Column:
    """Check that the start, end and duration are non-null and the end is not before the start."""
    return ~ends_before_start() & col("trip_seconds").isNotNull()


def invalid_reason() -> Column:
    """Return the reason code for an invalid trip, or null if the trip is valid."""
    return first_matching_label(
        {
            "MISSING_START": col("trip_start_timestamp").isNull(),
            "MISSING_END": col("trip_end_timestamp").isNull(),
            "END_BEFORE_START": ends_before_start(),
            "MISSING_SECONDS": col("trip_seconds").isNull(),
        }
    )


def is_high_fare_short_trip() -> Column:
    return (
        (col("fare") >= 1000) & (col("trip_miles") < 1) & (col("trip_seconds") < 1800)
    )


def is_extreme_fare_short_distance() -> Column:
    return (col("fare") >= 5000) & (col("trip_miles") < 5)


def fare_anomaly_reason() -> Column:
    """Return the reason code for an anomalous fare, or null if the fare is normal."""
    return first_matching_label(
        {
            "MISSING_FARE": col("fare").isNull(),
            "HIGH_FARE_SHORT_TRIP": is_high_fare_short_trip(),
            "EXTREME_FARE_SHORT_DISTANCE": is_extreme_fare_short_distance(),
        }
    )


def has_fare_anomaly() -> Column:
    return fare_anomaly_reason().isNotNull()


def is_implausibly_slow() -> Column:
    """Check whether a long trip averages below ``SLOW_TRIP_MPH``. Never null: null mileage counts as plausible."""
    mph = try_divide("trip_miles", col("trip_seconds") / 3600.0)
    return coalesce(
        (col("trip_seconds") >= SLOW_TRIP_SECONDS) & (mph < SLOW_TRIP_MPH), lit(False)
    )


def duration_reason() -> Column:
    """Return the reason code for an unusual duration, or null. Only ``IMPLAUSIBLE_SPEED`` makes a trip untrusted."""
    return first_matching_label(
        {
            "IMPLAUSIBLE_SPEED": is_implausibly_slow(),
            "ZERO_DURATION": col("trip_seconds") == 0,
            "LONG_TRIP": col("trip_seconds") > CAPACITY_SECONDS,
        }
    )


def occupies_vehicle() -> Column:
    """Check whether the trip counts toward the active time of a known vehicle."""
    return (
        col("taxi_id").isNotNull() & (col("trip_seconds") > 0) & ~is_implausibly_slow()
    )
