"""Uniform random shuffle into exactly sized shards, using a hypergeometric communication matrix.

The matrix gives the number of rows each partition sends to each shard, sampled to match a uniform
shuffle. Each partition permutes its rows and splits them according to its row of the matrix; after the
exchange, each shard permutes the rows it received. (Gustedt, "Efficient sampling of random permutations",
Journal of Discrete Algorithms 2008.) The rows are staged once and shuffled once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from tripflow.llm.corpus import unpack_row_struct, row_struct
from tripflow.llm.verdicts import row_key
from tripflow.llm.workers import add_package_to_worker_path
from tripflow.operators.joins import broadcast_if_small
from tripflow.sources.scratch import staged

# The low bits of ``monotonically_increasing_id`` hold the row's position within its partition.
_ROW_POSITION_MASK = 2**33 - 1
_SLICES_PER_TASK = 8


def draw_without_replacement(
    rng: np.random.Generator, population: np.ndarray, sample_size: int
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample, without NumPy's population limit of one billion.

    Bernoulli sampling gives a uniform subset of roughly the right size. Any surplus or shortfall
    is corrected the same way until the size is exact.
    """
    sampled = np.zeros_like(population)
    while shortfall := sample_size - sampled.sum():
        pool = population - sampled if shortfall > 0 else sampled
        sampled += np.sign(shortfall) * rng.binomial(pool, abs(shortfall) / pool.sum())
    return sampled


def sample_shard_counts(
    row_offsets: np.ndarray, partition_id: int, num_shards: int, seed: int
) -> np.ndarray:
    """Sample how many rows a partition sends to each shard. The last entry of ``row_offsets`` is the total row count.

    Shard capacity is split recursively between the two halves of the partition range. All tasks use
    the same seed for a given split, so their counts are consistent without ever materializing the
    matrix, which may have billions of cells.
    """
    total = row_offsets[-1]
    low = 0
    high = len(row_offsets) - 1
    shard_counts = total // num_shards + (np.arange(num_shards) < total % num_shards)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left_counts = draw_without_replacement(
            rng, shard_counts, row_offsets[middle] - row_offsets[low]
        )
        shard_counts, low, high = (
            (left_counts, low, middle)
            if partition_id < middle
            else (shard_counts - left_counts, middle, high)
        )
    return shard_counts


def _permute_within_partitions(docs: DataFrame, seed: int) -> DataFrame:
    """Stage the rows with their partition id (``block``) and a random position within the partition (``place``)."""
    # Hashing the sorted position is reproducible across runs and still gives duplicate rows different keys.
    sorted_docs = docs.select(row_struct(), row_key()).sortWithinPartitions("row_key")
    keyed = sorted_docs.withColumn(
        "draw", xxhash64(lit(seed), monotonically_increasing_id())
    )
    position = (
        monotonically_increasing_id().bitwiseAND(_ROW_POSITION_MASK).alias("place")
    )
    return staged(
        keyed.sortWithinPartitions("draw").select(
            "row", spark_partition_id().alias("block"), position
        )
    )


def _assign_shard(permuted: DataFrame, num_shards: int, seed: int) -> Column:
    """Return a column with each row's shard id. Only one count per partition is collected and broadcast."""
    spark = permuted.sparkSession
    add_package_to_worker_path(spark)
    partition_sizes = dict(permuted.groupBy("block").count().collect())
    ordered_sizes = [
        partition_sizes.get(partition_id, 0)
        for partition_id in range(max(partition_sizes, default=0) + 1)
    ]
    row_offsets = spark.sparkContext.broadcast(np.cumsum([0, *ordered_sizes]))

    def get_shard_ids(partition_ids: pa.Array, positions: pa.Array) -> pa.Array:
        partition_ids, positions, shard_ids = (
            partition_ids.to_numpy(),
            positions.to_numpy(),
            np.zeros(len(partition_ids), np.int32),
        )
        for partition_id in np.unique(partition_ids):
            shard_ends = sample_shard_counts(
                row_offsets.value, partition_id, num_shards, seed
            ).cumsum()
            shard_ids[partition_ids == partition_id] = np.searchsorted(
                shard_ends, positions[partition_ids == partition_id], side="right"
            )
        return pa.array(shard_ids)

    return arrow_udf(get_shard_ids, "int").asNondeterministic()("block", "place")


def shuffle_into_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Return ``docs`` with each row's random ``shard`` and its ``slot`` in that shard, both consecutive from 0.

    Shard sizes differ by at most one row, with larger shards first; if there are fewer rows than shards,
    the trailing shards are empty. Null, empty and duplicate rows are preserved, and existing ``shard`` or
    ``slot`` columns are replaced. The result is deterministic for the same input partitions and ``seed``.
    Each shard is permuted in slices (ranges of a random key), so it never has to fit in a single task.
    """
    if num_shards < 1 or seed < 0:
        raise ValueError("shards must be positive, and seed not negative")
    permuted = _permute_within_partitions(docs, seed)
    num_slices = math.ceil(
        _SLICES_PER_TASK
        * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        / num_shards
    )
    random_key = xxhash64(lit(seed), "block", "place")
    leading_bits = shiftright(random_key, 64 - num_slices.bit_length())
    assigned = permuted.withColumns(
        {
            "shard": _assign_shard(permuted, num_shards, seed),
            "draw": random_key,
            "slice": leading_bits,
        }
    )

    preceding_rows = F.sum("count").over(
        Window.partitionBy("shard").orderBy("slice")
    ) - col("count")
    slice_offsets = (
        assigned.groupBy("shard", "slice")
        .count()
        .select("shard", "slice", preceding_rows.alias("first_slot"))
    )
    position_in_slice = (
        row_number().over(
            Window.partitionBy("shard", "slice").orderBy("draw", "block", "place")
        )
        - 1
    )
    ranked = assigned.withColumn("within", position_in_slice).join(
        broadcast_if_small(slice_offsets), ["shard", "slice"]
    )
    return unpack_row_struct(
        ranked.withColumn("slot", col("first_slot") + col("within")), "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
