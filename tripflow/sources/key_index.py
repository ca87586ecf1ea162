"""An index that maps keys to the partition dates of their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64

from tripflow.operators.joins import broadcast_if_small
from tripflow.sources.scratch import materialize
from tripflow.sources.stored import Dates, StoredTable, collect_distinct_dates


def build_index_entries(df: DataFrame, key_col: str, date_col: str) -> DataFrame:
    return df.select(xxhash64(key_col).alias("key_hash"), col(date_col).alias("date"))


class KeyIndex(StoredTable):
    """A table of entries from :func:`build_index_entries` (about ten bytes each), bucketed by key hash.

    The index is append-only. Stale entries, duplicates and hash collisions do not affect
    correctness; at worst, they cause a reader to scan an extra date.
    """

    def _new_layout(self) -> dict:
        return {"buckets": self.spark.sparkContext.defaultParallelism}

    def _part(self, layout: dict) -> Column:
        return pmod("key_hash", lit(layout["buckets"])).cast("string")

    def entries_for(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return the index entries matching the key hashes of ``df``, scanning only the relevant buckets."""
        if not self.parts():
            return self.scan()
        key_hashes_df = broadcast_if_small(
            df.select(xxhash64(key_col).alias("key_hash")).distinct()
        )
        buckets = key_hashes_df.agg(collect_set(self._part(self.record()))).first()[0]
        return materialize(
            self.scan(buckets).join(key_hashes_df, "key_hash", "left_semi")
        )

    def dates_for(self, df: DataFrame, key_col: str) -> Dates:
        """Return the partition dates that may contain the keys in ``df``."""
        return collect_distinct_dates(self.entries_for(df, key_col), "date")
