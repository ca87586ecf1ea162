"""Join helpers that choose a join strategy based on measured data size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tripflow.functions.logic import all_of, sum_or_zero
from tripflow.sources.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.tripflow.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 1024**2

LARGE_INPUT_THRESHOLD_SETTING = "spark.tripflow.bulkyBytes"
DEFAULT_LARGE_INPUT_THRESHOLD = 16 * 1024**2

# Per-row overhead in a broadcast hash table, excluding the values.
_ROW_OVERHEAD_BYTES = 48


def is_large_input(df: DataFrame) -> bool:
    """Return whether the sources of ``df`` are large enough to justify an extra pass that reduces shuffle size."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    return size >= int(
        df.sparkSession.conf.get(
            LARGE_INPUT_THRESHOLD_SETTING, str(DEFAULT_LARGE_INPUT_THRESHOLD)
        )
    )


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate a value's size in bytes: its fixed-width slot in the row plus any variable-length data."""
    slot_bytes = lit(8).cast("long")
    if isinstance(dtype, StringType | BinaryType):
        return slot_bytes + zeroifnull(octet_length(value))
    if isinstance(dtype, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in dtype
            ),
            slot_bytes,
        )
    if isinstance(dtype, ArrayType):
        array_bytes = aggregate(
            value,
            slot_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, dtype.elementType),
        )
        return coalesce(array_bytes, slot_bytes)
    return slot_bytes


def checkpoint_and_measure(lookup_df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize a DataFrame and return it with a flag for whether it is small enough to broadcast."""
    field_bytes = (
        _estimate_value_bytes(col(field.name), field.dataType)
        for field in lookup_df.schema
    )
    row_bytes = sum(field_bytes, lit(_ROW_OVERHEAD_BYTES))
    observation = Observation()
    materialized = materialize(
        lookup_df.observe(observation, sum_or_zero(row_bytes).alias("bytes"))
    )
    limit = int(
        lookup_df.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )
    return materialized, observation.get["bytes"] <= limit


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Materialize the build side of a join and add a broadcast hint if it is within the size limit.

    Intended for derived tables that grow with the data. Spark only learns the size of an aggregate
    at runtime, when it has already shuffled the large side too. Measuring first avoids that shuffle.
    Above the limit, the join is a regular shuffle join in which adaptive query execution handles skew.
    """
    materialized, is_small = checkpoint_and_measure(lookup_df)
    return broadcast(materialized) if is_small else materialized


def find_keys_by_hash(
    df: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> DataFrame:
    """Return the distinct keys of ``df`` whose XXH64 hash is in ``hashes.key_hash``, as the build side of a join."""
    hash_lookup = broadcast_if_small(hashes.select("key_hash"))
    matched_keys = df.select(*keys).join(
        hash_lookup, xxhash64(*keys) == col("key_hash"), "left_semi"
    )
    return broadcast_if_small(matched_keys.distinct())


def keys_to_look_up(
    df: DataFrame, keys: Sequence[str], target_df: DataFrame
) -> DataFrame:
    """Return the keys of ``df`` that may exist in ``target_df``, as the build side of a semi or anti join with it.

    For large inputs, usually only a few keys match. These are found by shuffling 8-byte hashes, which
    avoids shuffling the target's rows or broadcasting every key. A hash collision only adds a false positive.
    """
    keys_df = df.select(*keys)
    if is_large_input(keys_df):
        left, right = (
            side.select(xxhash64(*keys).alias("key_hash")).distinct()
            for side in (keys_df, target_df)
        )
        return find_keys_by_hash(
            keys_df, keys, left.join(right.hint("merge"), "key_hash", "left_semi")
        )
    return broadcast_if_small(keys_df)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping only the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )
