"""Deterministic deduplication by key.

Duplicates are rare, so they are detected by shuffling 8-byte key hashes instead of full rows. A hash
collision only makes a row a duplicate candidate; candidates are then compared by their actual keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tripflow.operators.joins import broadcast_if_small, checkpoint_and_measure
from tripflow.sources.scratch import materialize, staged

PREFILTER_LIMIT_SETTING = "spark.tripflow.siftLimitBytes"
DEFAULT_PREFILTER_LIMIT = 256 * 1024**3


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _find_duplicate_hashes(rows: DataFrame, key: str) -> DataFrame:
    return (
        rows.groupBy(xxhash64(key).alias("_key_hash"))
        .count()
        .filter(col("count") > 1)
        .drop("count")
    )


def _split_by_hashes(
    rows: DataFrame, key: str, duplicate_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    join_condition = xxhash64(key) == col("_key_hash")
    return rows.join(duplicate_hashes, join_condition, "left_anti"), rows.join(
        duplicate_hashes, join_condition, "left_semi"
    )


def split_duplicate_candidates(
    rows: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those with a guaranteed unique key and duplicate candidates."""
    return _split_by_hashes(
        rows, key, broadcast_if_small(_find_duplicate_hashes(rows, key))
    )


def try_broadcast_split(
    rows: DataFrame, key: str
) -> tuple[DataFrame, DataFrame] | None:
    """Like :func:`split_duplicate_candidates`, but broadcast the duplicate hashes so ``rows`` is not shuffled.

    Return ``None`` if the hashes are too large to broadcast. For inputs above the prefilter limit
    this is assumed without computing them.
    """
    if _estimate_size_bytes(rows) > int(
        rows.sparkSession.conf.get(
            PREFILTER_LIMIT_SETTING, str(DEFAULT_PREFILTER_LIMIT)
        )
    ):
        return None
    duplicate_hashes, is_small = checkpoint_and_measure(
        _find_duplicate_hashes(rows, key)
    )
    return (
        _split_by_hashes(rows, key, broadcast(duplicate_hashes)) if is_small else None
    )


def first_per_key(rows: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the first row per key by ``order_by`` (ascending, nulls first), using a single shuffle.

    Spark optimizes a filter on row number 1 into a per-task top-1 before the shuffle, so a hot key
    shuffles only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return (
        rows.withColumn("_position", row_number)
        .filter(col("_position") == 1)
        .drop("_position")
    )


def deduplicate_by_key(
    rows: DataFrame, key: str, order_by: Sequence[str], reused: bool = False
) -> DataFrame:
    """Like :func:`first_per_key`, but shuffle only the duplicate candidates when their hashes can be broadcast.

    All other rows then skip the shuffle and still benefit from predicate pushdown and column pruning.
    If a full shuffle is needed and ``reused`` is set, the result is staged so that the shuffle runs
    only once.
    """
    if split := try_broadcast_split(rows, key):
        unique_rows, candidates = split
        # Ranking reads every column, so materialize the result to avoid recomputing it on each use.
        return unique_rows.union(materialize(first_per_key(candidates, key, order_by)))
    deduplicated = first_per_key(rows, key, order_by)
    return staged(deduplicated) if reused else deduplicated


def flag_first_per_key(
    rows: DataFrame, key: str, order_by: Sequence[str], flag_col: str
) -> DataFrame:
    """Return all rows, with ``flag_col`` true only on the row per key that :func:`deduplicate_by_key` keeps.

    Duplicates stay in the output, so they cannot be dropped before the shuffle. To avoid skew, a key's
    rows are first ranked per input partition, and only each partition's top row goes to the final task.
    """
    unique_rows, candidates = split_duplicate_candidates(
        rows.withColumn("_heat", spark_partition_id()), key
    )
    is_first = (
        F.row_number().over(Window.partitionBy(key, "_heat").orderBy(*order_by)) == 1
    )
    final_bucket = -1
    flagged = candidates.withColumn(
        "_heat", when(is_first, final_bucket).otherwise(col("_heat"))
    )
    flagged = flagged.withColumn(flag_col, is_first & (col("_heat") == final_bucket))
    return unique_rows.withColumn(flag_col, lit(True)).union(flagged).drop("_heat")
