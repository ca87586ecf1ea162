"""Cleaned trips and the state needed to merge new raw rows incrementally, without rereading earlier ones."""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif

from tripflow import rules
from tripflow.models import silver
from tripflow.models.silver import TRIP_KEY, DEDUP_ORDER
from tripflow.operators.changes import (
    apply_changes,
    compute_signed_diff,
    get_unchanged_rows,
)
from tripflow.operators.codes import moved_as_codes
from tripflow.operators.dedup import first_per_key, try_broadcast_split
from tripflow.operators.joins import is_large_input, find_keys_by_hash
from tripflow.session import run_concurrently
from tripflow.sources import files
from tripflow.sources.key_index import KeyIndex, build_index_entries
from tripflow.sources.schemas import TRIPS_SCHEMA
from tripflow.sources.scratch import materialize
from tripflow.sources.stored import Dates, StoredTable, collect_distinct_dates

# Deduplicated trips are partitioned by local start date; this date is used when the start is null.
NULL_DATE_SENTINEL = datetime.date(1970, 1, 1)

# Groups of columns whose values repeat across trips. They account for most of the row size.
_LOW_CARDINALITY_GROUPS = (
    ("taxi_id",),
    ("company", "payment_type"),
    *(
        tuple(name for name in silver.LOCATION_COLUMNS if name.startswith(prefix))
        for prefix in ("pickup_", "dropoff_")
    ),
)

_FILES_PER_PART = 8


def _with_filing_date(deduped_trips: DataFrame) -> DataFrame:
    return deduped_trips.withColumn(
        "filing_date",
        coalesce(silver.local_start().cast("date"), lit(NULL_DATE_SENTINEL)),
    )


def _irregular(deduped_trips: DataFrame) -> DataFrame:
    """Return trips that cannot be recovered after cleaning: invalid rows and those with a literal 'Unknown' company."""
    return _with_filing_date(
        deduped_trips.filter(
            ~rules.is_valid_trip().eqNullSafe(True) | (col("company") == rules.UNKNOWN)
        )
    )


def clean_changes(raw_changes: DataFrame) -> DataFrame:
    """Convert :meth:`TripLedger.changes` output to cleaned trips removed (``sign`` -1) and added (``sign`` +1)."""
    before, after = (
        silver.clean(raw_changes.filter(col("sign") == sign)) for sign in (-1, 1)
    )
    return compute_signed_diff(before, after)


def _apply_table_changes(table: StoredTable, changes: DataFrame) -> None:
    if partitions := table.parts_of(collect_distinct_dates(changes, table.date_column)):
        table.replace_parts(
            apply_changes(table.scan(partitions), changes, [TRIP_KEY]), partitions
        )


@dataclass(frozen=True)
class TripLedger:
    """Deduplication state: the cleaned ``trips`` plus two small tables under ``state_dir``.

    One holds the few deduplicated rows that cleaning drops or makes ambiguous, since an invalid row
    still takes precedence over versions that sort after it. The other maps each key to its partition date.
    """

    trips: StoredTable
    state_dir: str

    @property
    def _irregular(self) -> StoredTable:
        return StoredTable(
            self.trips.spark,
            files.join(self.state_dir, "irregular_winners"),
            "filing_date",
        )

    @property
    def _index(self) -> KeyIndex:
        return KeyIndex(self.trips.spark, files.join(self.state_dir, "key_index"))

    def create_if_absent(self) -> None:
        empty_trips = self.trips.spark.read.schema(TRIPS_SCHEMA).parquet()
        self._irregular.create_if_absent(_irregular(empty_trips).schema)
        self._index.create_if_absent(
            build_index_entries(
                _with_filing_date(empty_trips), TRIP_KEY, "filing_date"
            ).schema
        )
        self.trips.create_if_absent(silver.clean(empty_trips).schema)

    def _cleaned_by_part(self, valid_trips: DataFrame, anew: bool = False) -> DataFrame:
        """Repartition and clean valid, deduplicated trips for writing. Derived columns are added after the shuffle."""
        dated_trips = valid_trips.withColumn(
            "trip_date", silver.local_start().cast("date")
        )
        return silver.enrich_trips(
            moved_as_codes(
                dated_trips,
                _LOW_CARDINALITY_GROUPS,
                lambda df: self.trips.gathered(df, anew),
            )
        )

    def replace_trips(self, deduped_trips: DataFrame) -> None:
        """Overwrite the ledger from deduplicated raw trips. :meth:`rebuild_index` must be called afterwards."""
        valid_trips = deduped_trips.filter(rules.is_valid_trip())
        run_concurrently(
            self.trips.spark,
            lambda: self.trips.replace(
                self._cleaned_by_part(valid_trips, anew=True), by_part_already=True
            ),
            lambda: self._irregular.replace(_irregular(deduped_trips)),
        )

    def rebuild_index(self) -> None:
        valid_entries = build_index_entries(self.trips.scan(), TRIP_KEY, "trip_date")
        self._index.replace(
            valid_entries.union(
                build_index_entries(self._irregular.scan(), TRIP_KEY, "filing_date")
            )
        )

    def dates_for(self, keys: DataFrame) -> Dates:
        """Return the dates that may contain trips with these keys."""
        return self._index.dates_for(keys, TRIP_KEY)

    def changes(self, raw_trips: DataFrame) -> DataFrame:
        """Return the deduplicated raw rows superseded (``sign`` -1) and added (``sign`` +1) by ``raw_trips``.

        Stored trips are read only for dates containing an incoming key. In a large batch,
        rows with a new, unique key bypass the deduplication shuffle.
        """
        index_entries = self._index.entries_for(raw_trips, TRIP_KEY)
        existing_trips = raw_trips.limit(0)
        if dates := collect_distinct_dates(index_entries, "date"):
            matched_keys = find_keys_by_hash(raw_trips, [TRIP_KEY], index_entries)
            irregular = self._irregular.scan_dates(dates).select(*TRIPS_SCHEMA.names)
            regular = self.trips.scan_dates(dates).withColumn(
                "company", nullif("company", lit(rules.UNKNOWN))
            )
            versions = irregular.withColumn("trust", lit(0)).union(
                regular.select(*TRIPS_SCHEMA.names, lit(1))
            )
            existing_trips = first_per_key(
                versions.join(matched_keys, TRIP_KEY, "left_semi"), TRIP_KEY, ["trust"]
            )
            existing_trips = materialize(existing_trips.drop("trust"))
        combined_trips = existing_trips.unionByName(raw_trips)
        split_result = (
            try_broadcast_split(combined_trips, TRIP_KEY)
            if is_large_input(raw_trips)
            else None
        )
        unique_trips, duplicate_candidates = split_result or (
            combined_trips.limit(0),
            combined_trips,
        )
        diff = compute_signed_diff(
            existing_trips, first_per_key(duplicate_candidates, TRIP_KEY, DEDUP_ORDER)
        )
        return diff.unionByName(unique_trips.withColumn("sign", lit(1)))

    def _patch_trips(self, changes: DataFrame, first_try: bool) -> None:
        """Rewrite the affected partitions. Existing rows of large partitions are shuffled only for file compaction."""
        if not (
            partitions := self.trips.parts_of(
                collect_distinct_dates(changes, silver.local_start())
            )
        ):
            return
        existing_trips = self.trips.scan(partitions)
        added_trips = changes.filter(col("sign") > 0).drop("sign")
        unchanged_trips = get_unchanged_rows(
            existing_trips, changes, [TRIP_KEY], first_try
        )
        if is_large_input(existing_trips) and len(
            existing_trips.inputFiles()
        ) < _FILES_PER_PART * len(partitions):
            merged_trips = unchanged_trips.unionByName(
                self._cleaned_by_part(added_trips)
            )
        else:
            merged_trips = self._cleaned_by_part(
                unchanged_trips.select(*TRIPS_SCHEMA.names).unionByName(added_trips)
            )
        self.trips.replace_parts(merged_trips, partitions, by_part_already=True)

    def apply(self, raw_changes: DataFrame, first_try: bool = False) -> None:
        """Idempotently apply persisted :meth:`changes`, rewriting only the affected partitions.

        ``first_try`` indicates that the ledger has not been modified since the changes were computed.
        """
        new_entries = build_index_entries(
            _with_filing_date(raw_changes.filter(col("sign") > 0)),
            TRIP_KEY,
            "filing_date",
        )
        run_concurrently(
            self.trips.spark,
            lambda: self._index.append(new_entries),
            lambda: _apply_table_changes(self._irregular, _irregular(raw_changes)),
            lambda: self._patch_trips(
                raw_changes.filter(rules.is_valid_trip()), first_try
            ),
        )
