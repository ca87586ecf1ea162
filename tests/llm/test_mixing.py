from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents,
)
from tests.support import LARGE_TABLE_CONF, assert_same_rows, read_rows, settings
from tripflow.llm import queries, recipe
from tripflow.llm.mixing import mix_sources, weights_by_source, plan_mix, cyclic_weights


def count_words(text: str | None) -> int:
    return len((text or "").encode().split())


def reference_source_targets(rows: list[tuple]) -> dict[str | None, float]:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, capped_targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = 1.5 * sizes.total() - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: 2.0 * sizes[source]
                for source in targets
                if targets[source] > 2 * sizes[source]
            }
        ):
            return capped_targets | targets
        capped_targets |= newly_capped


def assert_valid_mix(plan, rows: list[tuple]) -> None:
    rows_by_source = defaultdict(list)
    targets = reference_source_targets(rows)
    for row in plan:
        rows_by_source[row.source].append(row)
    assert_same_rows(
        [(row.doc_id, row.size) for row in plan],
        [(doc_id, count_words(text)) for doc_id, text, _ in rows],
    )
    for source, source_rows in rows_by_source.items():
        total = sum(row.size for row in source_rows)
        rate = targets[source] / total if total else 0
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= max(
            row.size for row in source_rows
        )
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        for row in source_rows:
            assert (row.source_size, row.target) == (
                total,
                pytest.approx(targets[source]),
            )
            assert (
                math.floor(rate) <= row.copies <= min(math.ceil(rate), 2)
                and row.taken == row.copies * row.size
            )


def test_query_meets_source_targets(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_rows(sample_dir, "documents")
    ]
    assert_valid_mix(queries.source_mix(spark, sample_dir).collect(), rows)


def test_edge_case_output_matches_mix_plan(spark):
    docs = create_edge_case_documents(spark)
    weights = cyclic_weights(recipe.SOURCE_WEIGHTS)
    plan = plan_mix(docs, weights, **recipe.MIX_OPTIONS).collect()
    assert_valid_mix(plan, EDGE_CASE_ROWS)
    mixed_df = mix_sources(docs, weights, **recipe.MIX_OPTIONS)
    assert mixed_df.dtypes == docs.dtypes
    expected = [
        (row.doc_id, row.size, row.source) for row in plan for _ in range(row.copies)
    ]
    assert_same_rows(
        [(row.doc_id, count_words(row.text), row.source) for row in mixed_df.collect()],
        expected,
    )


def test_mix_depends_on_seed_not_partitioning(spark):
    rows = [
        (n, "word " * (5 if n % 2 else n % 17), "hot" if n % 3 else f"cold {n % 4}")
        for n in range(600)
    ]

    def get_copy_counts(num_partitions: int, seed: int) -> dict[int, int]:
        plan_df = plan_mix(
            create_documents_df(spark, rows, num_partitions),
            cyclic_weights([1]),
            seed=seed,
        )
        return dict(plan_df.select("doc_id", "copies").collect())

    with settings(
        spark,
        LARGE_TABLE_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        multi_partition_counts = get_copy_counts(7, seed=0)
    assert (
        multi_partition_counts
        == get_copy_counts(1, seed=0)
        != get_copy_counts(1, seed=1)
    )


def test_per_source_weights_with_duplicate_rows(spark):
    rows = [(1, "same words", "a")] * 10 + [
        (2, "one two three four", None),
        (3, "left out", "unnamed"),
    ]
    mixed_df = mix_sources(
        create_documents_df(spark, rows),
        weights_by_source({"a": 14, None: 12}),
        max_repeats=3,
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 7, 2: 3}


def test_empty_input(spark):
    assert (
        mix_sources(create_documents_df(spark, []), cyclic_weights([1])).collect() == []
    )
