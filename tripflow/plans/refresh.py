"""Propagate trip changes from the merged silver table to downstream tables.

Every step is idempotent: instead of incrementing stored aggregates, it recomputes the affected rows
from the trips on those dates and overwrites only their partitions.
"""

from __future__ import annotations

import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.clock import DAY
from tripflow.models import gold, reports, silver, vehicles
from tripflow.operators.joins import broadcast_if_small
from tripflow.plans.catalog import (
    MODELS,
    LabelledTrips,
    Tables,
    depends_on,
    stored_table,
)
from tripflow.session import map_concurrently
from tripflow.sources.stored import Dates, StoredTable, collect_distinct_dates

# Tables whose rows for a date depend only on that date's trips.
_PER_DATE_TABLES = (
    "fact_taxi_trip",
    "fact_daily_demand",
    "pickup_geospatial",
    "daily_operations_kpis",
    "company_daily_performance",
    "tip_earners_daily",
    "executive_trip_table",
    "holiday_weather_impact",
    "daily_forecast_features",
    "forecast_dashboard",
)

# Tables at vehicle-day grain, mapped to the transform that builds each from the vehicle-days.
_VEHICLE_DAY_TABLES = {
    "vehicle_activity_day": lambda df: df,
    "vehicle_utilization_report": reports.utilization,
}


def _find_stale_label_dates(table: StoredTable, current_labels: DataFrame) -> Dates:
    return collect_distinct_dates(
        table.scan().join(current_labels, current_labels.columns, "left_anti"),
        table.date_column,
    )


def _scan_trips_with_lookback(trips: LabelledTrips, dates: Dates) -> DataFrame:
    """Scan the partitions whose trips could overlap ``dates``, using the longest recorded trip as the lookback."""
    lookback_days = (
        trips.labels.read().agg(F.max("longest_seconds")).first()[0] or 0
    ) // DAY + 1
    date_ranges = [
        (
            str(datetime.date.fromordinal(max(date.toordinal() - lookback_days, 1))),
            str(date),
        )
        for date in dates
    ]
    partitions = [
        name
        for name in trips.parts()
        if any(start[: len(name)] <= name <= end for start, end in date_ranges)
    ]
    return trips.scan(partitions)


def _refresh_vehicle_days(
    tables: dict[str, StoredTable],
    trips: LabelledTrips,
    changes: DataFrame,
    labels: DataFrame,
) -> None:
    """Recompute the vehicle-days affected by old or new trip versions, and update stale labels."""
    join_keys = list(vehicles.VEHICLE_DAY_KEY)
    affected_days = broadcast_if_small(vehicles.get_affected_vehicle_days(changes))
    identities = vehicles.identity_lookup(labels)
    dates = collect_distinct_dates(affected_days, "activity_date")
    candidate_trips = vehicles.filter_trips_by_vehicle_days(
        _scan_trips_with_lookback(trips, dates), affected_days
    )
    recomputed = vehicles.with_identity(
        vehicles.measure_days(candidate_trips).join(
            affected_days, join_keys, "left_semi"
        ),
        identities,
    )
    for name, table in tables.items():
        partitions = table.parts_of(dates | _find_stale_label_dates(table, identities))
        unaffected = vehicles.with_identity(
            table.scan(partitions).join(affected_days, join_keys, "left_anti"),
            identities,
        )
        table.replace_parts(
            _VEHICLE_DAY_TABLES[name](recomputed).unionByName(unaffected), partitions
        )


def refresh_tables(changes: DataFrame, warehouse_dir: str, data_dir: str) -> None:
    """Refresh the rows affected by ``changes`` in existing gold and report tables to match silver.

    Dimensions and predictions missing from the warehouse are loaded from ``data_dir``.
    """
    spark = changes.sparkSession
    get_table = partial(stored_table, spark, warehouse_dir)
    trips = get_table("silver_trips")
    labels = Tables(spark, warehouse_dir)["label_lookup"]

    def refresh_dates(name: str) -> None:
        target = get_table(name)
        dates = collect_distinct_dates(
            gold.trusted(changes) if depends_on(name, "trusted_trips") else changes,
            "trip_date",
        )
        tables_to_rebuild = [name, "fact_taxi_trip", "fact_daily_demand"]
        if "predictions" not in target.record().get("stored_inputs", ()):
            tables_to_rebuild.append("predictions")
        catalog = Tables(spark, data_dir, warehouse_dir, rebuild=tables_to_rebuild)
        catalog.use("clean_trips", trips.scan_dates(dates))
        catalog.use("label_lookup", labels)
        recomputed = catalog[name].select(*target.scan(()).columns)
        target.replace_dates(
            recomputed, dates, "trip_date", by_part_already=MODELS[name].row_by_row
        )
        if isinstance(target, LabelledTrips):
            target.labels.replace(labels)
        elif depends_on(name, "label_lookup"):
            partitions = target.parts_of(_find_stale_label_dates(target, labels))
            target.replace_parts(
                silver.with_taxi_labels(target.scan(partitions), labels, "taxi_id"),
                partitions,
            )

    map_concurrently(
        spark,
        refresh_dates,
        [name for name in _PER_DATE_TABLES if get_table(name).is_complete()],
    )
    if existing_tables := {
        name: get_table(name)
        for name in _VEHICLE_DAY_TABLES
        if get_table(name).is_complete()
    }:
        _refresh_vehicle_days(existing_tables, trips, changes, labels)
