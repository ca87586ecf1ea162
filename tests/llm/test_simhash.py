from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, read_rows
from tripflow.llm import pigeonhole, queries
from tripflow.llm.components import LINK_SCHEMA, connected_components
from tripflow.llm.simhash import drop_near_duplicates, find_near_duplicates


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & 1).sum()) > len(hashes)
    )


def reference_components(values: set[int], max_distance: int) -> dict[int, int]:
    """Map each value to the minimum of its connected component, using brute-force Hamming distance comparisons."""
    roots = {}
    for start in sorted(values):
        frontier = [start] * (roots.setdefault(start, start) == start)
        for value in frontier:
            neighbors = [
                other
                for other in values - roots.keys()
                if ((value ^ other) % 2**64).bit_count() <= max_distance
            ]
            roots |= dict.fromkeys(neighbors, start)
            frontier += neighbors
    return roots


def reference_near_duplicates(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    roots = reference_components({value for _, value in fingerprints}, 3)
    min_doc_ids = {
        roots[value]: doc_id
        for doc_id, value in sorted(
            (p for p in fingerprints if p[0] is not None), reverse=True
        )
    }
    return [
        (doc_id, f"{value:016x}", min_doc_ids.get(roots[value]))
        for doc_id, value in fingerprints
    ]


def test_near_duplicate_query_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    actual_df = queries.near_copies(spark, sample_dir).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_same_rows(actual_df.collect(), reference_near_duplicates(rows))


def test_handles_edge_cases(spark):
    actual = find_near_duplicates(create_edge_case_documents(spark)).collect()
    assert_same_rows(
        [row[:3] for row in actual], reference_near_duplicates(EDGE_CASE_ROWS)
    )
    # doc_id 10 has two dissimilar texts, so two components share that ID.
    assert Counter(row.doc_id for row in actual if row.kept) == Counter(
        [-(2**63), 1, 4, 6, 7, 8, 9, 10, 10, None]
    )


def test_keeps_one_row_per_component(spark):
    text = generate_text(6000, "original")
    near_duplicates = [(100 + n, f"{text} afterword {n}", "web") for n in range(20)]
    docs = create_edge_case_documents(spark).unionByName(
        create_documents_df(spark, near_duplicates), allowMissingColumns=True
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    components = {
        row[2:] for row in reference_near_duplicates(EDGE_CASE_ROWS + near_duplicates)
    }
    assert_same_rows(deduped_df.select("doc_id").distinct().collect(), components)
    assert deduped_df.filter("doc_id BETWEEN 100 AND 200").count() == 1


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "max_distance, group_rows", [(0, 10_000), (3, 10_000), (3, 150), (5, 10_000)]
)
def test_search_matches_brute_force_on_skewed_fingerprints(
    spark, max_distance, group_rows
):
    rng = random.Random(max_distance)
    values = [rng.getrandbits(64) for _ in range(150)]
    for _ in range(900):
        base_value = values[0] if rng.random() < 0.4 else rng.choice(values)
        values.append(
            base_value
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    signed_values = {value - 2**63 for value in values}

    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint long"
    )
    actual_df = connected_components(
        pigeonhole.find_near_duplicate_links(fingerprints_df, max_distance, group_rows)
    )
    expected = reference_components(signed_values, max_distance)
    assert_same_rows(
        actual_df.collect(),
        [(value, root) for value, root in expected.items() if value != root],
    )


def test_long_path_across_tasks_forms_one_component(spark):
    nodes = random.Random(0).sample(range(400), 400)
    links_df = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in itertools.pairwise(nodes)], LINK_SCHEMA
    )
    assert_same_rows(
        connected_components(links_df, links_per_task=100).collect(),
        [(node, 0) for node in range(1, 400)],
    )


def test_correlated_bits_share_a_group():
    bits = np.tile(np.random.default_rng(0).integers(0, 2, (2000, 8)), 8).astype(float)
    groups = pigeonhole.group_correlated_bits(bits.T @ bits, len(bits))
    assert sorted(map(sorted, groups)) == [
        list(range(first, 64, 8)) for first in range(8)
    ]


def test_thresholds_adapt_to_estimated_candidate_counts():
    groups = np.arange(64).reshape(8, 8).tolist()
    uniform = np.ones((8, 256), np.int64)

    def get_allocation(histograms: np.ndarray) -> list[tuple[int, int]]:
        partitions = pigeonhole.allocate_partitions(groups, histograms, 3)
        assert sum(partition.threshold + 1 for partition in partitions) == 4
        return [(len(partition.bits), partition.threshold) for partition in partitions]

    assert sorted(threshold for _, threshold in get_allocation(uniform * 1000)) == [
        0,
        0,
        1,
    ]
    assert get_allocation(uniform * 10**8) == [(32, 1), (32, 1)]
    # Three groups that are constant across all fingerprints prune no candidates, so their partition must be wider.
    skewed = uniform * 1000
    skewed[:3] = np.eye(256, dtype=np.int64)[0] * 256_000
    width, threshold = get_allocation(skewed)[0]
    assert width > 24 or threshold == -1


@pytest.mark.parametrize("threshold", [0, 1, 2])
def test_routes_cover_each_probe_exactly_once(threshold):
    routes = pigeonhole.build_probe_routes(
        pigeonhole.BitPartition(tuple(range(52, 64)), threshold)
    )
    flips = [flip for route in routes for flip in route.flips if not flip & route.fixed]
    assert (
        len(flips)
        == len(set(flips))
        == sum(math.comb(12, num_flipped) for num_flipped in range(threshold + 1))
    )
