from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, octet_length

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents,
    run_sql_on_documents,
)
from tests.support import (
    LARGE_TABLE_CONF,
    assert_matches_table,
    assert_same_rows,
    get_executed_plan,
    settings,
)
from tripflow.llm import exact_dedup, plain_sql, queries
from tripflow.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
)


def normalized_sha256(text: str | None) -> str:
    return hashlib.sha256((text or "").encode().lower()).hexdigest()


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_table(
        queries.exact_copies(spark, sample_dir),
        run_sql_on_documents(plain_sql.EXACT_DUPLICATES_SQL, sample_dir),
    )


@pytest.mark.parametrize("choose", [min, max])
def test_edge_case_rows(spark, choose):
    ids_by_hash = defaultdict(list)
    for doc_id, text, _ in EDGE_CASE_ROWS:
        ids_by_hash[normalized_sha256(text)].append(doc_id)
    keep_ids = {
        key: choose((i for i in ids if i is not None), default=None)
        for key, ids in ids_by_hash.items()
    }

    actual = find_exact_duplicates(
        create_edge_case_documents(spark), keep_largest=choose is max, fan_in=2
    ).collect()
    expected = [
        (doc_id, keep_ids[key], len(ids), key)
        for key, ids in ids_by_hash.items()
        for doc_id in ids
    ]
    assert_same_rows(
        [(row.doc_id, row.keep_id, row.group_size, row.text_sha256) for row in actual],
        expected,
    )
    assert_same_rows(
        [(row.text_sha256, row.doc_id) for row in actual if row.kept], keep_ids.items()
    )


@pytest.mark.parametrize("limits", [{}, LARGE_TABLE_CONF])
def test_dedup_keeps_one_unchanged_row_per_text(spark, limits):
    docs = create_edge_case_documents(spark)
    with settings(spark, limits):
        deduped_df = drop_exact_duplicates(docs)
        rows = deduped_df.collect()
    assert deduped_df.dtypes == docs.dtypes
    assert Counter(normalized_sha256(row.text) for row in rows) == Counter(
        {normalized_sha256(text) for _, text, _ in EDGE_CASE_ROWS}
    )
    assert all(
        row[:3] in EDGE_CASE_ROWS
        and row[3:] == tuple(f"own {name}" for name in CONFLICTING_COLUMN_NAMES)
        for row in rows
    )


def test_empty_input(spark):
    assert (
        find_exact_duplicates(create_documents_df(spark, [])).collect()
        == drop_exact_duplicates(create_documents_df(spark, [])).collect()
        == []
    )


@pytest.mark.parametrize("fan_in, rounds", [(2, 4), (3, 3), (16, 1)])
def test_sort_merge_uses_one_shuffle_per_round_and_no_python_udfs(
    spark, fan_in, rounds
):
    signature_cols = [
        (col("id") % 3).alias(name) for name in ("digest", "bytes", "witness")
    ]
    entries_df = spark.range(100).select(
        col("id").alias("doc_id"), col("id").alias("entry"), *signature_cols
    )
    merged_df = merge_runs(
        entries_df.withColumn("run", col("doc_id") % 10), False, fan_in
    )
    assert sorted(
        (row.winner.doc_id, row.group_size) for row in merged_df.collect()
    ) == [(0, 34), (1, 33), (2, 33)]
    plan = get_executed_plan(merged_df)
    assert plan.count("Exchange") == rounds and "SortAggregate" in plan
    assert not re.search("HashAggregate|SinglePartition|Python|Arrow", plan)


def test_resolves_signature_collisions(spark, monkeypatch):
    original_signature = exact_dedup._signature

    def collide_when_unsalted(text, salt):
        weak_signature = [
            lit(b"0").alias("digest"),
            octet_length(text).alias("bytes"),
            lit("0").alias("witness"),
        ]
        return original_signature(text, salt) if salt else weak_signature

    monkeypatch.setattr(exact_dedup, "_signature", collide_when_unsalted)
    result_df = find_exact_duplicates(
        create_documents_df(spark, [(1, "abc"), (2, "xyz"), (3, "XYZ")])
    )
    assert_same_rows(
        result_df.select("doc_id", "keep_id").collect(), [(1, 1), (2, 2), (3, 2)]
    )
