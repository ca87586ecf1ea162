"""Incrementally apply late-arriving trips to the stored tables, with the same result as a full rebuild.

Each delivery lands as a bronze partition named by its content hash. Its change set is computed once
from the silver ledger and persisted. The partition is marked as processed (``absorbed``) only after
the last table is written, and every run finishes pending partitions first. Replays and failures at
any point therefore never lose or duplicate a trip, and earlier raw rows are never reread.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnull, lit, xxhash64

from tripflow.functions.logic import first_matching_label
from tripflow.models import silver
from tripflow.models.silver import TRIP_KEY
from tripflow.models.vehicles import VEHICLE_DAY_KEY
from tripflow.operators.joins import checkpoint_and_measure
from tripflow.plans.build import (
    LAYER_STEPS,
    report_tables,
    get_layer_steps,
    get_layer_tables,
)
from tripflow.plans.catalog import Tables, stored_table, get_trip_ledger
from tripflow.plans.ledger import TripLedger, clean_changes
from tripflow.plans.refresh import refresh_tables
from tripflow.sources import files
from tripflow.sources.inputs import read_input
from tripflow.sources.scratch import materialize, resolve_output_dir
from tripflow.sources.stored import StoredTable


def compute_content_hash(delivery: DataFrame) -> str:
    """Return a content-based partition name, independent of row order, file layout and location."""
    hash_columns = [*delivery.columns, *map(isnull, delivery.columns)]
    checksums = [
        F.sum(xxhash64(lit(seed), *hash_columns).cast("decimal(38, 0)"))
        for seed in (1, 2)
    ]
    fingerprint = " ".join(map(str, delivery.agg(count("*"), *checksums).first()))
    return f"delivery-{hashlib.sha256(fingerprint.encode()).hexdigest()[:32]}"


def _ensure_trips(spark: SparkSession, data_dir: str, warehouse_dir: str) -> None:
    """Build the bronze trips and the silver trips with their ledger, if missing or incomplete."""
    if not stored_table(spark, warehouse_dir, "raw_taxi_trips").is_complete():
        Tables(spark, data_dir, warehouse_dir).publish(
            ["raw_taxi_trips"], warehouse_dir
        )
    if not stored_table(spark, warehouse_dir, "silver_trips").record().get("ledger_id"):
        Tables(spark, warehouse_dir, rebuild=["silver_trips"]).publish(
            ["silver_trips"], warehouse_dir
        )


class _Warehouse:
    """A warehouse's bronze trips and silver ledger, each built on initialization if missing."""

    def __init__(self, spark: SparkSession, warehouse_dir: str, data_dir: str):
        _ensure_trips(spark, data_dir, warehouse_dir)
        self._spark = spark
        self._folder = warehouse_dir
        self._data_dir = data_dir
        self.bronze = stored_table(spark, warehouse_dir, "raw_taxi_trips")
        self._ledger = get_trip_ledger(spark, warehouse_dir)
        self._ledger_id = self._ledger.trips.record()["ledger_id"]

    def _worked_out(self, partition: str, name: str) -> StoredTable:
        return StoredTable(
            self._spark,
            files.join(self._ledger.state_dir, "deliveries", partition, name),
        )

    def _is_worked_out(self, partition: str) -> bool:
        return (
            self._worked_out(partition, "roster").record().get("ledger_id")
            == self._ledger_id
        )

    def changes(self, partition: str) -> DataFrame:
        """Return a partition's changes to the cleaned trips; empty if the full silver build included it."""
        if self._is_worked_out(partition):
            return materialize(
                clean_changes(self._worked_out(partition, "winners").read())
            )
        return clean_changes(self.bronze.scan(()).withColumn("sign", lit(1)))

    def catch_up(self) -> dict[str, DataFrame]:
        """Process pending bronze partitions, resuming any interrupted one first. Return changes by partition."""
        pending = self.bronze.parts() - set(self._ledger.trips.record()["absorbed"])
        ordered_partitions = sorted(
            pending,
            key=lambda partition: (not self._is_worked_out(partition), partition),
        )
        return {partition: self._absorb(partition) for partition in ordered_partitions}

    def _absorb(self, partition: str) -> DataFrame:
        trips = self._ledger.trips
        raw_changes = self._worked_out(partition, "winners")
        roster = self._worked_out(partition, "roster")
        if is_retry := self._is_worked_out(partition):
            changes = self.changes(partition)
        else:
            raw_changes.replace(self._ledger.changes(self.bronze.scan([partition])))
            changes = materialize(clean_changes(raw_changes.read()))
            roster.replace(
                silver.update_roster(trips.labels.read(), changes),
                ledger_id=self._ledger_id,
            )
        self._ledger.apply(raw_changes.read(), first_try=not is_retry)
        trips.labels.replace(roster.read())
        refresh_tables(changes, self._folder, self._data_dir)
        trips.note(absorbed=[*trips.record()["absorbed"], partition])
        return changes


def process_pending_trips(
    spark: SparkSession, warehouse_dir: str, data_dir: str
) -> list[str]:
    """Propagate bronze partitions left by streams or failed runs to all tables. Return the partition names."""
    return list(_Warehouse(spark, str(warehouse_dir), data_dir).catch_up())


def apply_delivery(spark: SparkSession, warehouse_dir: str, data_dir: str) -> DataFrame:
    """Apply ``late_taxi_trips`` to all existing warehouse tables and return the trip changes."""
    delivery = read_input(spark, data_dir, "late_taxi_trips")
    warehouse = _Warehouse(spark, str(warehouse_dir), data_dir)
    partition = compute_content_hash(delivery)
    changes_by_partition = warehouse.catch_up()
    if partition not in warehouse.bronze.parts():
        warehouse.bronze.put(partition, delivery)
        changes_by_partition = warehouse.catch_up()
    if partition in changes_by_partition:
        return changes_by_partition[partition]
    # This delivery was already processed, but a table may since have been rebuilt from only the initial load.
    changes = warehouse.changes(partition)
    refresh_tables(changes, str(warehouse_dir), data_dir)
    return changes


def _build_missing_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str, names: list[str]
) -> None:
    """Ensure the bronze and silver trips exist, then build any missing tables in ``names``."""
    _ensure_trips(spark, data_dir, warehouse_dir)
    catalog = Tables(spark, data_dir, warehouse_dir)
    for step in get_layer_steps(*LAYER_STEPS):
        catalog.publish(
            [name for name in step if name in names and not catalog.stored(name)],
            warehouse_dir,
        )


def _apply_delivery_and_read(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> tuple[DataFrame, DataFrame]:
    """Build the table from ``data_dir`` if missing, apply the late delivery, and return the table and trip changes."""
    warehouse_dir = resolve_output_dir(spark, output_dir)
    _build_missing_tables(spark, data_dir, warehouse_dir, [name])
    changes = apply_delivery(spark, warehouse_dir, data_dir)
    return stored_table(spark, warehouse_dir, name).read(), changes


def _with_change_type(
    trips: DataFrame, changes: DataFrame, ledger: TripLedger
) -> DataFrame:
    """Add ``change_type`` to the ledger's ``trips`` and append a row for each deleted key.

    If the changes are too large to broadcast, only trips on dates containing their keys are joined.
    """
    net_sign = F.sum("sign")
    change_type = first_matching_label(
        {"inserted": net_sign > 0, "deleted": net_sign < 0}, otherwise="updated"
    ).alias("change_type")
    change_types, is_small = checkpoint_and_measure(
        changes.groupBy(TRIP_KEY).agg(change_type)
    )
    if is_small:
        tagged_trips = trips.join(broadcast(change_types), TRIP_KEY, "left")
    else:
        is_affected_date = ledger.trips.is_on(ledger.dates_for(change_types))
        candidate_trips = trips.filter(is_affected_date).join(
            change_types, TRIP_KEY, "left"
        )
        tagged_trips = candidate_trips.unionByName(
            trips.filter(~is_affected_date), allowMissingColumns=True
        )
    deleted_keys = change_types.filter(col("change_type") == "deleted")
    return tagged_trips.fillna({"change_type": "unchanged"}).unionByName(
        deleted_keys, allowMissingColumns=True
    )


def silver_trips_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the late delivery into the stored silver trips and report the change type for each key."""
    warehouse_dir = resolve_output_dir(spark, output_dir)
    merged, changes = _apply_delivery_and_read(
        spark, data_dir, warehouse_dir, "silver_trips"
    )
    output_columns = (
        "taxi_id",
        "trip_start_timestamp",
        "trip_date",
        "trip_seconds",
        "trip_total",
        "company",
        "taxi_label",
    )
    return _with_change_type(
        merged, changes, get_trip_ledger(spark, warehouse_dir)
    ).select(TRIP_KEY, "change_type", *output_columns)


def company_daily_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored company report after the late delivery, rewriting only the affected partitions."""
    return _apply_delivery_and_read(
        spark, data_dir, output_dir, "company_daily_performance"
    )[0]


def vehicle_days_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored vehicle-days after the late delivery, including every day a changed trip spans."""
    vehicle_days, _ = _apply_delivery_and_read(
        spark, data_dir, output_dir, "vehicle_activity_day"
    )
    return vehicle_days.select(
        *VEHICLE_DAY_KEY,
        "active_minutes",
        "trip_count",
        "max_concurrent_trips",
        "implausible_records_excluded",
        "capacity_classification",
        "day_night_flag",
    )


def warehouse_delivery_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bring all 21 tables up to date with the late delivery and return their row counts.

    Tables missing from ``output_dir`` are first built from the initial load.
    """
    warehouse_dir = resolve_output_dir(spark, output_dir)
    names = get_layer_tables(*LAYER_STEPS)
    _build_missing_tables(spark, data_dir, warehouse_dir, names)
    apply_delivery(spark, warehouse_dir, data_dir)
    return report_tables(spark, warehouse_dir, dict.fromkeys(names, "current")).drop(
        "outcome"
    )
