"""Hamming-distance similarity join on 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into partitions and assign each a threshold ``t``, so that the values ``t + 1`` sum to
the maximum distance plus one. Two fingerprints within that distance then differ in at most ``t`` bits
of some partition. Any such allocation finds every matching pair; statistics are only used to minimise
cost. (Qin et al., "GPH: Similarity Search in Hamming Space", ICDE 2018.)
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    transform,
    xxhash64,
)

from tripflow.llm.components import LINK_SCHEMA, UnionFind
from tripflow.llm.workers import add_package_to_worker_path
from tripflow.operators.joins import broadcast_if_small

FINGERPRINT_BITS = 64

# Bits per group. Partitions consist of whole groups, and each group gets an exact value histogram.
_GROUP_BITS = 8


class BitPartition(NamedTuple):
    bits: tuple[int, ...]
    threshold: int


class ProbeRoute(NamedTuple):
    """The probes of one bit partition that do not flip any ``fixed`` bits, so lookups stay local to a task."""

    partition: int
    fixed: int
    flips: list[int]


def bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def _bit_mask(bits: Iterable[int]) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def _sum_bit_statistic(
    fingerprints: DataFrame, statistic: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``statistic``, which maps a bit matrix to a fixed-size array of counts, over all fingerprints."""
    total = statistic(np.zeros((0, FINGERPRINT_BITS), np.uint8)).astype(np.int64)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_counts = (
            statistic(bit_matrix(batch[0].to_numpy())).astype(np.int64)
            for batch in batches
        )
        counts = sum(batch_counts, np.zeros_like(total)).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts != 0]}
        )

    partial_counts = fingerprints.mapInArrow(aggregate_batches, "cell long, count long")
    for cell, count in partial_counts.groupBy("cell").sum("count").collect():
        total.flat[cell] = count
    return total


def group_correlated_bits(cooccurrence: np.ndarray, num_rows: int) -> list[list[int]]:
    """Group bits greedily, always adding the bit most correlated with the most recently selected ones."""
    joint_probs = cooccurrence / max(num_rows, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal().clip(1e-12))
    correlation = np.abs(covariance / np.outer(stddev, stddev))
    order = [int(correlation.sum(axis=0).argmax())]
    while len(order) < FINGERPRINT_BITS:
        scores = correlation[order[-_GROUP_BITS:]].sum(axis=0)
        scores[order] = -1
        order.append(int(scores.argmax()))
    return [
        order[start : start + _GROUP_BITS]
        for start in range(0, FINGERPRINT_BITS, _GROUP_BITS)
    ]


def distance_distribution(histogram: np.ndarray) -> np.ndarray:
    """Return the fraction of pairs at each Hamming distance, given one bit group's value histogram."""
    values = np.arange(len(histogram))
    probs = histogram / max(histogram.sum(), 1)
    return np.bincount(
        np.bitwise_count(values[:, None] ^ values).ravel(),
        np.outer(probs, probs).ravel(),
    )


def allocate_partitions(
    groups: Sequence[Sequence[int]], histograms: np.ndarray, max_distance: int
) -> list[BitPartition]:
    """Merge adjacent bit groups into partitions and choose their thresholds by dynamic programming.

    A partition's cost per fingerprint is its probe count plus its estimated candidate count, assuming
    independent groups. Using fewer partitions than the basic pigeonhole principle requires gives
    longer keys. A threshold of -1 excludes a partition from the search.
    """
    num_rows = histograms[0].sum()
    distributions = [distance_distribution(histogram) for histogram in histograms]

    @cache
    def find_best_allocation(
        start: int, budget: int, partitions_left: int
    ) -> tuple[float, tuple[BitPartition, ...]]:
        if not budget or not partitions_left or start == len(groups):
            return (math.inf if budget else 0.0), ()
        options = []
        for stop, allocated in itertools.product(
            range(start + 1, len(groups) + 1), range(budget + 1)
        ):
            bits = tuple(itertools.chain(*groups[start:stop]))
            num_probes = sum(
                math.comb(len(bits), num_flips) for num_flips in range(allocated)
            )
            num_candidates = (
                num_rows
                * reduce(np.convolve, distributions[start:stop])[:allocated].sum()
            )
            cost, rest = find_best_allocation(
                stop, budget - allocated, partitions_left - bool(allocated)
            )
            options.append(
                (
                    num_probes + num_candidates + cost,
                    (BitPartition(bits, allocated - 1), *rest),
                )
            )
        return min(options)

    return list(find_best_allocation(0, max_distance + 1, max(max_distance, 1))[1])


def choose_partitions(
    fingerprints: DataFrame, num_rows: int, max_distance: int
) -> list[BitPartition]:
    """Choose bit partitions and thresholds from statistics collected in two passes over the fingerprints."""
    groups = group_correlated_bits(
        _sum_bit_statistic(fingerprints, lambda bits: bits.T.astype(float) @ bits),
        num_rows,
    )

    def compute_histograms(bits: np.ndarray) -> np.ndarray:
        group_values = (np.packbits(bits[:, group], axis=1).ravel() for group in groups)
        return np.stack(
            [np.bincount(values, minlength=2**_GROUP_BITS) for values in group_values]
        )

    return allocate_partitions(
        groups, _sum_bit_statistic(fingerprints, compute_histograms), max_distance
    )


def build_probe_routes(partition: BitPartition) -> list[ProbeRoute]:
    """Split a partition into ``threshold + 1`` segments and route each probe to a segment it leaves unchanged."""
    bits = partition.bits
    num_segments = partition.threshold + 1
    routes = [
        ProbeRoute(_bit_mask(bits), _bit_mask(bits[offset::num_segments]), [])
        for offset in range(num_segments)
    ]
    for num_flips in range(num_segments):
        for flip_mask in map(_bit_mask, itertools.combinations(bits, num_flips)):
            next(route for route in routes if not flip_mask & route.fixed).flips.append(
                flip_mask
            )
    return routes


def _probe(fingerprints: np.ndarray, route: ProbeRoute, max_distance: int) -> pa.Table:
    """Find, verify and union candidate pairs. Each step checks one candidate per probe, so memory stays linear."""
    fingerprints = np.sort(fingerprints)
    union_find = UnionFind(fingerprints)
    unsigned = fingerprints.view(np.uint64)
    key_order = np.argsort(fingerprints & route.partition)
    keys = fingerprints[key_order] & route.partition
    positions = np.arange(len(key_order))
    for flip_mask in route.flips:
        # Only search later positions, so each pair is checked once.
        candidate_pos = np.maximum(
            np.searchsorted(keys, keys ^ flip_mask), positions + 1
        )
        query_idx = key_order
        end = np.searchsorted(keys, keys ^ flip_mask, side="right")
        while (has_more := candidate_pos < end).any():
            query_idx = query_idx[has_more]
            candidate_pos = candidate_pos[has_more]
            end = end[has_more]
            is_match = (
                np.bitwise_count(
                    unsigned[query_idx] ^ unsigned[key_order[candidate_pos]]
                )
                <= max_distance
            )
            union_find.join(query_idx[is_match], key_order[candidate_pos[is_match]])
            candidate_pos += 1
    return union_find.links()


def find_near_duplicate_links(
    fingerprints: DataFrame, max_distance: int, max_bucket_rows: int = 500_000
) -> DataFrame:
    """Link distinct ``fingerprint`` values into the same components as all pairs within ``max_distance`` would.

    Each fingerprint is shuffled once per route, ``max_distance + 1`` times in total, to the hash bucket
    (``lane``) of its fixed bits. Buckets above ``max_bucket_rows`` are split into chunks, and each pair of chunks
    gets its own group, so no match is missed. Each group emits a spanning forest rather than all matching pairs.
    """
    spark = fingerprints.sparkSession
    add_package_to_worker_path(spark)
    fingerprints = fingerprints.select("fingerprint")
    num_rows = fingerprints.count()
    routes = [
        route
        for partition in choose_partitions(fingerprints, num_rows, max_distance)
        for route in build_probe_routes(partition)
    ]

    num_buckets = max(
        math.ceil(4 * num_rows / max_bucket_rows),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    bucket_by_route = [
        pmod(xxhash64(col("fingerprint").bitwiseAND(route.fixed)), num_buckets)
        for route in routes
    ]
    bucketed = fingerprints.select(
        "fingerprint", posexplode(array(*bucket_by_route)).alias("route", "lane")
    )
    skewed_buckets = (
        bucketed.groupBy("route", "lane")
        .agg(ceil(F.count("*") / max_bucket_rows).alias("chunks"))
        .filter("chunks > 1")
    )
    num_chunks = coalesce("chunks", lit(1))
    chunk_id = pmod(F.hash("fingerprint"), num_chunks)
    chunk_pairs = transform(
        sequence(lit(0), num_chunks - 1),
        lambda other_id: sort_array(array(chunk_id, other_id)),
    )

    def probe_group(group: pa.Table) -> pa.Table:
        return _probe(
            group["fingerprint"].to_numpy(),
            routes[group["route"][0].as_py()],
            max_distance,
        )

    replicated = bucketed.join(
        broadcast_if_small(skewed_buckets), ["route", "lane"], "left"
    ).withColumn("tile", explode(chunk_pairs))
    chunk_pair_id = (col("tile")[0] * num_chunks + col("tile")[1]).alias("tile")
    groups = replicated.select("route", "lane", chunk_pair_id, "fingerprint").groupBy(
        "route", "lane", "tile"
    )
    return groups.applyInArrow(probe_group, LINK_SCHEMA)
