from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from tests.llm.support import create_documents_df, create_edge_case_documents
from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    list_data_files,
    get_executed_plan,
    read_rows,
    settings,
)
from tripflow.llm import queries
from tripflow.llm.sharding import (
    draw_without_replacement,
    sample_shard_counts,
    shuffle_into_shards,
    write_shards,
)


def assert_balanced_contiguous_shards(rows, num_shards: int) -> None:
    sizes = [
        len(rows) // num_shards + (shard < len(rows) % num_shards)
        for shard in range(num_shards)
    ]
    expected = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_draws_are_hypergeometric():
    rng = np.random.default_rng(0)
    population_counts = np.array([2, 0, 3, 4])
    num_trials = 6000
    observed = Counter(
        tuple(draw_without_replacement(rng, population_counts, 4))
        for _ in range(num_trials)
    )
    for sample, count in observed.items():
        expected = (
            num_trials
            * math.prod(map(math.comb, population_counts, sample))
            / math.comb(9, 4)
        )
        assert sum(sample) == 4 and abs(count - expected) < 4 * math.sqrt(expected)


def test_per_block_shard_counts_have_exact_marginals_at_any_size():
    sizes = [5, 0, 3 * 10**10, 7, 10**10, 0, 1]
    matrix = np.stack(
        [
            sample_shard_counts(np.cumsum([0, *sizes]), block, 6, 1)
            for block in range(len(sizes))
        ]
    )
    assert (
        matrix.min() >= 0
        and matrix.sum(axis=1).tolist() == sizes
        and np.ptp(matrix.sum(axis=0)) <= 1
    )


def test_shard_manifest_assigns_each_document_to_one_slot(spark, sample_dir):
    actual = queries.shard_manifest(spark, sample_dir).collect()
    assert_balanced_contiguous_shards(actual, 40)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows([(*row[:4], row.grown_shard) for row in actual], expected)


def test_shuffle_is_uniform_and_deterministic_with_one_exchange(spark):
    docs = spark.range(0, 8000, 1, 5).selectExpr(
        "id DIV 2 AS doc_id", "'twice' AS text"
    )
    sharded_df = shuffle_into_shards(docs, 4)
    assert get_executed_plan(sharded_df).count("Exchange hashpartitioning") == 1
    rows = sorted(sharded_df.collect())
    ids, _, shards, slots = zip(*rows)
    assert abs(np.corrcoef([ids, shards, slots])[0, 1:]).max() < 0.05
    assert 0.22 < np.mean(np.equal(shards[::2], shards[1::2])) < 0.28
    with settings(spark, LARGE_TABLE_CONF | {"spark.sql.shuffle.partitions": 3}):
        assert sorted(shuffle_into_shards(docs, 4).collect()) == rows
    assert sorted(shuffle_into_shards(docs, 4, seed=1).collect()) != rows


def test_handles_edge_cases_and_more_shards_than_rows(spark):
    docs = create_edge_case_documents(spark)
    for num_shards in (3, 40):
        sharded_df = shuffle_into_shards(docs, num_shards)
        assert_balanced_contiguous_shards(sharded_df.collect(), num_shards)
        assert_same_rows(
            sharded_df.drop("shard", "slot").collect(),
            docs.drop("shard", "slot").collect(),
        )


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        shuffle_into_shards(
            create_documents_df(spark, [(n, "text") for n in range(50)]), 3
        ),
        str(tmp_path / "shards"),
    )
    assert_balanced_contiguous_shards(
        spark.read.parquet(str(tmp_path / "shards")).collect(), 3
    )
    slots_per_file = [
        pq.ParquetFile(path).read()["slot"].to_pylist()
        for path in list_data_files(tmp_path)
    ]
    assert all(slots == sorted(slots) for slots in slots_per_file)


def test_handles_empty_input(spark):
    assert shuffle_into_shards(create_documents_df(spark, []), 4).collect() == []
