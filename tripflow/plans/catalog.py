"""Warehouse table definitions, their dependencies and their storage locations."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripflow.models import gold, reports, silver, vehicles
from tripflow.operators.joins import broadcast_if_small
from tripflow.plans.ledger import TripLedger
from tripflow.session import run_concurrently, map_concurrently
from tripflow.sources import files
from tripflow.sources.inputs import read_input
from tripflow.sources.stored import DEFAULT_PARTITION, PARTITION_COLUMN, StoredTable


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Model:
    """A table definition. A model without ``inputs`` reads the source dataset of the same name.

    A model without a ``layer`` is a shared intermediate that is never stored. Tables that grow with
    trip volume are partitioned by ``date_column``. A model is ``row_by_row`` if it never shuffles
    its first input. If ``label_after`` is set, the taxi label is inserted after that column.
    """

    layer: str | None
    build: Callable[..., DataFrame] = _identity
    inputs: tuple[str, ...] = ()
    date_column: str | None = None
    row_by_row: bool = False
    label_after: str | None = None


_CALENDAR_DIMENSIONS = ("dim_weather", "dim_holiday")
_DIMENSIONS = (*_CALENDAR_DIMENSIONS, "dim_community_area")

MODELS = {
    "raw_taxi_trips": Model("bronze"),
    "raw_weather": Model("bronze"),
    "raw_holidays": Model("bronze"),
    "winning_trips": Model(None, silver.deduplicate, ("raw_taxi_trips",)),
    "clean_trips": Model(None, silver.clean, ("winning_trips",)),
    "label_lookup": Model(None, silver.label_lookup, ("clean_trips",)),
    "silver_trips": Model(
        "silver", _identity, ("clean_trips",), "trip_date", label_after="company"
    ),
    "silver_weather": Model("silver", silver.type_weather, ("raw_weather",)),
    "silver_holidays": Model("silver", silver.type_holidays, ("raw_holidays",)),
    "dim_weather": Model("gold", inputs=("silver_weather",)),
    "dim_holiday": Model("gold", inputs=("silver_holidays",)),
    "dim_community_area": Model("gold", inputs=("community_areas",)),
    "trusted_trips": Model(None, gold.trusted, ("clean_trips",), row_by_row=True),
    "fact_taxi_trip": Model(
        "gold",
        gold.trip_fact,
        ("trusted_trips",),
        "trip_date",
        row_by_row=True,
        label_after="taxi_id",
    ),
    "fact_daily_demand": Model(
        "gold", gold.daily_demand, ("trusted_trips", *_CALENDAR_DIMENSIONS)
    ),
    "pickup_geospatial": Model(
        "gold", gold.pickup_cells, ("clean_trips", *_DIMENSIONS), "trip_date"
    ),
    "vehicle_day_measures": Model(None, vehicles.measure_days, ("clean_trips",)),
    "identities": Model(None, vehicles.identity_lookup, ("label_lookup",)),
    "vehicle_activity_day": Model(
        "gold",
        vehicles.with_identity,
        ("vehicle_day_measures", "identities"),
        "activity_date",
    ),
    "daily_operations_kpis": Model(
        "report", reports.operations_by_day, ("trusted_trips",)
    ),
    "company_daily_performance": Model(
        "report", reports.companies_by_day, ("trusted_trips",), "trip_date"
    ),
    "tip_earners_daily": Model(
        "report", reports.taxis_by_day, ("trusted_trips", "label_lookup"), "trip_date"
    ),
    "executive_trip_table": Model(
        "report",
        reports.wide_trips,
        ("trusted_trips", *_DIMENSIONS),
        "trip_date",
        row_by_row=True,
    ),
    "holiday_weather_impact": Model(
        "report", reports.demand_by_kind_of_day, ("fact_daily_demand",)
    ),
    "vehicle_utilization_report": Model(
        "report",
        reports.utilization,
        ("vehicle_activity_day",),
        "activity_date",
        row_by_row=True,
    ),
    "daily_forecast_features": Model("report", gold.daily_totals, ("trusted_trips",)),
    "predictions": Model("ml", reports.type_predictions, ("prediction_runs",)),
    "forecast_dashboard": Model(
        "report", reports.demand_beside_forecast, ("fact_daily_demand", "predictions")
    ),
}

STORED_TABLES = tuple(name for name, model in MODELS.items() if model.layer)

# Intermediate models mapped to the stored table that, if it exists, can be read instead of computing them.
STORED_SUBSTITUTES = {
    "clean_trips": "silver_trips",
    "trusted_trips": "fact_taxi_trip",
    "vehicle_day_measures": "vehicle_activity_day",
}


def depends_on(name: str, upstream: str) -> bool:
    """Return whether ``name`` is ``upstream`` or depends on it, directly or transitively."""
    return name == upstream or (
        name in MODELS and any(depends_on(dep, upstream) for dep in MODELS[name].inputs)
    )


@dataclass(frozen=True)
class LabelledTrips(StoredTable):
    """A trip table whose taxi labels are stored in a sibling ``taxi_labels`` table and joined on read.

    Adding a taxi renumbers the subsequent taxis in its company, so storing labels inline would
    force a full table rewrite on nearly every delivery.
    """

    label_after: str = "company"

    @property
    def labels(self) -> StoredTable:
        return StoredTable(self.spark, files.sibling_path(self.path, "taxi_labels"))

    def label_lookup(self) -> DataFrame:
        """Return the stored labels as a lookup table, broadcast if small enough."""
        return broadcast_if_small(self.labels.read().select(*silver.LABEL_COLUMNS))

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        return silver.with_stored_taxi_labels(
            self.scan(partitions), self.labels.read(), self.label_after
        )

    def _in_file_order(self, rows: DataFrame) -> DataFrame:
        # Sort by taxi so the long IDs compress well in downstream outputs, regardless of fleet size.
        return rows.sortWithinPartitions(PARTITION_COLUMN, "taxi_id")


def stored_table(spark: SparkSession, warehouse_dir: str, name: str) -> StoredTable:
    """Return a handle to the table at ``<warehouse_dir>/<layer>/<name>``."""
    model = MODELS[name]
    table_args = spark, files.join(warehouse_dir, model.layer, name), model.date_column
    return (
        LabelledTrips(*table_args, model.label_after)
        if model.label_after
        else StoredTable(*table_args)
    )


def get_trip_ledger(spark: SparkSession, warehouse_dir: str) -> TripLedger:
    return TripLedger(
        stored_table(spark, warehouse_dir, "silver_trips"),
        files.join(warehouse_dir, "silver", "ledger"),
    )


class Tables:
    """Resolves inputs, intermediate models and tables to DataFrames by name.

    ``data_dir`` contains inputs, a built warehouse, or both; set ``warehouse_dir`` if the warehouse
    is in a separate location. Stored tables are read, and all others are computed from their
    dependencies, so the same job can run on raw inputs or, far more cheaply, on a warehouse.
    Tables listed in ``rebuild`` are always recomputed.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        warehouse_dir: str | None = None,
        rebuild: Collection[str] = (),
    ):
        self.spark = spark
        self._data_dir = str(data_dir)
        self._warehouse_dir = str(warehouse_dir or data_dir)
        self._rebuild = rebuild
        self._frames: dict[str, DataFrame] = {}
        self._adopted: dict[str, StoredTable] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._load(name)
        return self._frames[name]

    def open(self, names: Collection[str]) -> dict[str, DataFrame]:
        """Load several tables, failing on an invalid input schema before anything is written."""
        return {name: self[name] for name in names}

    def stored(self, name: str) -> StoredTable | None:
        """Return the stored table backing ``name``, or None if it must be computed."""
        name = STORED_SUBSTITUTES.get(name, name)
        if name in self._adopted or name in self._rebuild or name not in STORED_TABLES:
            return self._adopted.get(name)
        table = stored_table(self.spark, self._warehouse_dir, name)
        return table if table.is_complete() else None

    def use(self, name: str, rows: DataFrame) -> None:
        """Override the table or intermediate model ``name`` with ``rows`` for subsequent lookups."""
        self._frames[name] = rows

    def adopt(self, name: str, table: StoredTable) -> None:
        """Register ``table`` as the source for ``name`` and any intermediate models it substitutes for."""
        self._adopted[name] = table
        for stale_name in (
            name,
            *(
                step
                for step, substitute in STORED_SUBSTITUTES.items()
                if substitute == name
            ),
        ):
            self._frames.pop(stale_name, None)

    def publish(
        self, names: Collection[str], output_dir: str, **metadata: object
    ) -> None:
        """Overwrite the named tables concurrently. They must not depend on each other.

        Downstream models built afterwards read the stored data. ``metadata`` is recorded for each
        table once all of its writes have finished.
        """

        def publish_table(name: str) -> None:
            table = stored_table(self.spark, output_dir, name)
            if name == "silver_trips":
                self._publish_silver_trips(get_trip_ledger(self.spark, output_dir))
            elif isinstance(table, LabelledTrips):
                self.expect_several_passes()
                labels = self["label_lookup"]
                table.replace(
                    self._derive(name), self._is_by_part_already(name)
                ).labels.replace(labels)
            else:
                table.replace(self[name], self._is_by_part_already(name))
            table.note(
                stored_inputs=[dep for dep in MODELS[name].inputs if self.stored(dep)],
                **metadata,
            )
            self.adopt(name, table)

        map_concurrently(self.spark, publish_table, names)

    def _publish_silver_trips(self, ledger: TripLedger) -> None:
        """Rebuild the silver trips, recording bronze partitions as ``absorbed`` only when the ledger is complete."""
        table = ledger.trips
        bronze = self.stored("raw_taxi_trips")
        processed_partitions = sorted(bronze.parts()) if bronze else [DEFAULT_PARTITION]
        self.expect_several_passes()
        if table.is_complete():
            table.note(ledger_id=None)
        ledger.replace_trips(self["winning_trips"])
        run_concurrently(
            self.spark,
            ledger.rebuild_index,
            lambda: table.labels.replace(silver.build_fleet_roster(table.scan())),
        )
        table.note(ledger_id=uuid.uuid4().hex, absorbed=processed_partitions)

    def expect_several_passes(self) -> None:
        """Mark the trips for reuse so that deduplication runs only once across multiple scans."""
        if "winning_trips" not in self._frames and not self.stored("clean_trips"):
            self.use(
                "winning_trips", silver.deduplicate(self["raw_taxi_trips"], reused=True)
            )

    def _is_by_part_already(self, name: str) -> bool:
        model = MODELS[name]
        return model.row_by_row and bool(
            self.stored(model.inputs[0]) or self._is_by_part_already(model.inputs[0])
        )

    def _derive(self, name: str) -> DataFrame:
        model = MODELS.get(name)
        if model is None or not model.inputs:
            return read_input(self.spark, self._data_dir, name)
        return model.build(*(self[dep] for dep in model.inputs))

    def _load(self, name: str) -> DataFrame:
        if table := self.stored(name):
            return table.scan() if name in STORED_SUBSTITUTES else table.read()
        if name == "label_lookup" and (trips := self.stored("silver_trips")):
            return trips.label_lookup()
        label_after = name in MODELS and MODELS[name].label_after
        if label_after or depends_on(name, "label_lookup"):
            self.expect_several_passes()
        rows = self._derive(name)
        return (
            silver.with_taxi_labels(rows, self["label_lookup"], label_after)
            if label_after
            else rows
        )
