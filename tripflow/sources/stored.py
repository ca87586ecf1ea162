"""Partitioned Parquet tables that support full and per-partition overwrites.

Overwrites of a complete table use Spark's dynamic partition overwrite, which replaces partition
directories only after all tasks succeed. A failed write therefore leaves the existing data
readable, and a table can be overwritten by a query that reads from it.
"""

from __future__ import annotations

import datetime
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, expr, lit, substring
from pyspark.sql.types import StructType

from tripflow.functions.logic import as_column
from tripflow.session import is_local_mode, map_concurrently
from tripflow.sources import files

PARTITION_COLUMN = "storage_part"
MANIFEST_FILE = "_table.json"

# Default partition for tables that are not partitioned by date.
DEFAULT_PARTITION = "main"

# Length of the yyyy-MM-dd prefix used as the partition value.
PERIOD_LENGTHS = {"month": 7, "day": 10}
PERIOD_SETTING = "spark.tripflow.storagePeriod"

# Dates have low cardinality, so they are safe to collect to the driver.
Dates = set[datetime.date]


class IncompleteTableError(RuntimeError):
    """Raised when a table has no manifest or is missing a partition."""


def collect_distinct_dates(df: DataFrame, date_column: Column | str) -> Dates:
    return set(df.agg(collect_set(as_column(date_column).cast("date"))).first()[0])


def _with_constant_partition(df: DataFrame, partition: str) -> DataFrame:
    return df.withColumn(PARTITION_COLUMN, lit(partition)).withMetadata(
        PARTITION_COLUMN, {"constant": partition}
    )


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table at ``path``, optionally partitioned by the day or month of ``date_column``.

    A manifest listing the schema and partitions is written after the data. A directory without a
    manifest is considered incomplete, and reads fail instead of returning partial data.
    """

    spark: SparkSession
    path: str
    date_column: str | None = None

    def record(self) -> dict:
        """Return the table's manifest, or an empty dict if none has been written."""
        return files.read_metadata(self.spark, files.join(self.path, MANIFEST_FILE))

    def note(self, **metadata: object) -> None:
        """Merge ``metadata`` into the existing manifest."""
        self._write_record(self._complete_record() | metadata)

    def is_complete(self) -> bool:
        return bool(self.record())

    def parts(self) -> set[str]:
        """Return the non-empty partitions."""
        return set(self._complete_record()["parts"])

    def parts_of(self, dates: Iterable[datetime.date]) -> set[str]:
        """Return the partition values for ``dates``. These values sort chronologically."""
        prefix_length = PERIOD_LENGTHS[self._complete_record()["period"]]
        return {date.isoformat()[:prefix_length] for date in dates}

    def scan(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table's Parquet files. If ``partitions`` is given, files in other partitions are not listed."""
        manifest = self._complete_record()
        expected_dirs = {
            f"{PARTITION_COLUMN}={partition}" for partition in manifest["parts"]
        }
        if missing_dirs := expected_dirs - set(
            files.list_directory(self.spark, self.path)
        ):
            raise IncompleteTableError(
                f"{self.path} has lost {', '.join(sorted(missing_dirs))} and must be rebuilt"
            )
        scan_dirs = (
            expected_dirs
            if partitions is None
            else expected_dirs
            & {f"{PARTITION_COLUMN}={partition}" for partition in partitions}
        )
        reader = self.spark.read.schema(StructType.fromJson(manifest["schema"])).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(
            *(files.join(self.path, directory) for directory in sorted(scan_dirs))
        )

    def is_on(
        self, dates: Collection[datetime.date], date_column: str | None = None
    ) -> Column:
        """Return a predicate matching rows whose date is in ``dates``."""
        date_literals = ", ".join(f"DATE '{date}'" for date in sorted(dates))
        return (
            expr(f"date({date_column or self.date_column}) IN ({date_literals})")
            if dates
            else lit(False)
        )

    def scan_dates(self, dates: Collection[datetime.date]) -> DataFrame:
        return self.scan(self.parts_of(dates)).filter(self.is_on(dates))

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table. Equivalent to :meth:`scan` unless a subclass stores a column separately."""
        return self.scan(partitions)

    def gathered(self, df: DataFrame, use_new_layout: bool = False) -> DataFrame:
        """Rebalance ``df`` by partition so that it can be written with ``by_part_already``.

        Uses the table's current layout, or that of a full overwrite if ``use_new_layout`` is set.
        """
        return self._with_part(
            df, self._new_layout() if use_new_layout else self._complete_record()
        ).drop(PARTITION_COLUMN)

    def replace(
        self, df: DataFrame, by_part_already: bool = False, **metadata: object
    ) -> StoredTable:
        """Overwrite the whole table and store ``metadata`` in its manifest.

        Set ``by_part_already`` to skip the shuffle when ``df`` is already clustered by partition,
        for example when it is read directly from a table with the same date partitioning.
        """
        layout = self._new_layout()
        old_manifest = self.record()
        written = self._write(
            self._with_part(df, layout, not by_part_already),
            "dynamic" if old_manifest else "static",
        )
        self._empty(
            set(old_manifest.get("parts") or [DEFAULT_PARTITION] * (not written))
            - written,
            df.schema,
        )
        self._write_record(
            {
                "schema": df.schema.jsonValue(),
                "parts": sorted(written),
                **layout,
                **metadata,
            }
        )
        return self

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table for incremental writes if it does not already exist."""
        if not self.is_complete():
            self._write_record(
                {"schema": schema.jsonValue(), "parts": [], **self._new_layout()}
            )

    def append(self, df: DataFrame) -> set[str]:
        """Append ``df`` and return the partitions written."""
        written = self._write(self._with_part(df, self._complete_record()), "append")
        self.note(parts=sorted(self.parts() | written))
        return written

    def put(self, partition: str, df: DataFrame) -> None:
        """Overwrite one named partition of a table that is not partitioned by date."""
        self._replace_parts(_with_constant_partition(df, partition), {partition})

    def replace_parts(
        self, df: DataFrame, partitions: set[str], by_part_already: bool = False
    ) -> None:
        """Overwrite ``partitions`` with ``df``, leaving files in other partitions untouched."""
        if partitions:
            self._replace_parts(
                self._with_part(df, self._complete_record(), not by_part_already),
                partitions,
            )

    def replace_dates(
        self,
        df: DataFrame,
        dates: Collection[datetime.date],
        date_column: str | None = None,
        by_part_already: bool = False,
    ) -> None:
        """Replace the rows for ``dates`` with ``df``, rewriting only the affected partitions."""
        partitions = (
            self.parts_of(dates)
            if self.date_column
            else {DEFAULT_PARTITION for _ in dates}
        )
        unchanged_df = self.scan(partitions).filter(~self.is_on(dates, date_column))
        self.replace_parts(unchanged_df.unionByName(df), partitions, by_part_already)

    def _new_layout(self) -> dict:
        # In local mode, the overhead of many small partitions outweighs the benefit of finer-grained updates.
        default_period = "month" if is_local_mode(self.spark) else "day"
        return (
            {"period": self.spark.conf.get(PERIOD_SETTING, default_period)}
            if self.date_column
            else {}
        )

    def _part(self, layout: dict) -> Column | None:
        if not self.date_column:
            return None
        return substring(
            col(self.date_column).cast("date").cast("string"),
            1,
            PERIOD_LENGTHS[layout["period"]],
        )

    def _with_part(
        self, df: DataFrame, layout: dict, rebalance: bool = True
    ) -> DataFrame:
        if (partition_expr := self._part(layout)) is None:
            return _with_constant_partition(df, DEFAULT_PARTITION)
        # Rebalancing produces one file per small partition and splits large partitions across tasks.
        return (
            df.withColumn(PARTITION_COLUMN, partition_expr).hint(
                "rebalance", PARTITION_COLUMN
            )
            if rebalance
            else df.withColumn(PARTITION_COLUMN, partition_expr)
        )

    def _replace_parts(self, df: DataFrame, partitions: set[str]) -> None:
        existing = self.parts()
        written = self._write(df, "dynamic")
        self._empty((existing & partitions) - written, df.drop(PARTITION_COLUMN).schema)
        self.note(parts=sorted((existing - partitions) | written))

    def _in_file_order(self, df: DataFrame) -> DataFrame:
        """Hook for subclasses to add sort keys to the partition sort that Spark performs on write."""
        return df

    def _write(self, df: DataFrame, mode: str) -> set[str]:
        observation = Observation()
        observed_df = df.observe(
            observation, collect_set(PARTITION_COLUMN).alias("parts")
        )
        if partition := df.schema[PARTITION_COLUMN].metadata.get("constant"):
            # Spark skips the partition sort for a constant, but observe() hides it, so reapply the literal.
            observed_df = observed_df.withColumn(PARTITION_COLUMN, lit(partition))
        writer = (
            self._in_file_order(observed_df)
            .write.partitionBy(PARTITION_COLUMN)
            .option("compression", files.COMPRESSION)
        )
        if mode == "append":
            writer.mode("append").parquet(self.path)
        else:
            writer.mode("overwrite").option("partitionOverwriteMode", mode).parquet(
                self.path
            )
        return set(observation.get["parts"])

    def _empty(self, partitions: set[str], schema: StructType) -> None:
        """Truncate ``partitions`` by writing empty files, since dynamic overwrite skips partitions with no new rows."""
        empty_df = self.spark.read.schema(schema).parquet()

        def truncate_partition(partition: str) -> None:
            empty_df.write.mode("overwrite").parquet(
                files.join(self.path, f"{PARTITION_COLUMN}={partition}")
            )

        map_concurrently(self.spark, truncate_partition, partitions)

    def _complete_record(self) -> dict:
        if manifest := self.record():
            return manifest
        raise IncompleteTableError(self.path)

    def _write_record(self, manifest: dict) -> None:
        files.write_metadata(self.spark, files.join(self.path, MANIFEST_FILE), manifest)
