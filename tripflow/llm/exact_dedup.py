"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame operations.

Each input partition is a run of digests. In round ``r``, runs are merged if their ids are equal after
clearing the lowest ``r`` digits (in base ``fan_in``), as in a binomial tree. Each run is partitioned
by digest, so even the root run is distributed across tasks, and no task receives more than
``fan_in`` entries for the same text.

Entries merge only if their SHA-256, length and an independent secondary hash all match. Finally, the
full texts in each group are compared to rule out collisions. This check shuffles only the duplicate
texts if their ids are small enough to broadcast; otherwise it shuffles all texts once.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from tripflow.llm.corpus import lower_ascii, text_or_empty
from tripflow.llm.verdicts import apply_copy_counts, row_key
from tripflow.operators.joins import broadcast_if_small, join_null_safe
from tripflow.sources.scratch import staged

_SIGNATURE_COLUMNS = ["digest", "bytes", "witness"]


def _signature(text: str, salt: int) -> list[Column]:
    exprs = unhex(sha2(text, 256)), octet_length(text), xxhash64(lit(salt), text)
    return [expr.alias(name) for expr, name in zip(exprs, _SIGNATURE_COLUMNS)]


def merge_runs(entries: DataFrame, keep_largest: bool, fan_in: int) -> DataFrame:
    """Merge all runs and return the ``winner`` and ``group_size`` for each signature.

    Spark uses sort-based aggregation for structs, so each round is a multiway merge whose output
    runs are sorted by digest.
    """
    agg_func = F.max if keep_largest else F.min
    null_rank = col("doc_id").isNull() != lit(keep_largest)
    candidate = struct(null_rank.alias("standing"), "doc_id", "entry")
    runs = entries.select(
        "run",
        *_SIGNATURE_COLUMNS,
        candidate.alias("winner"),
        lit(1).alias("group_size"),
    )
    max_run_id = entries.agg(F.max("run")).first()[0] or 0
    for level in itertools.count(1):
        stride = fan_in**level
        target_run = (col("run") - col("run") % stride).alias("run")
        runs = runs.groupBy(target_run, *_SIGNATURE_COLUMNS).agg(
            agg_func("winner").alias("winner"), F.sum("group_size").alias("group_size")
        )
        if stride > max_run_id:
            return runs.drop("run")


def _is_collision_free(texts: DataFrame, duplicates: DataFrame, salt: int) -> bool:
    """Check that no two distinct texts among the candidate ``duplicates`` share a signature."""
    duplicate_texts = join_null_safe(
        texts, broadcast_if_small(duplicates.select("doc_id")), ["doc_id"], "left_semi"
    )
    distinct_counts = (
        duplicate_texts.select("normal")
        .distinct()
        .groupBy(*_signature("normal", salt))
        .count()
    )
    return distinct_counts.filter(col("count") > 1).isEmpty()


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = lower_ascii,
    keep_largest: bool = False,
    fan_in: int = 8,
    compare_texts: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_key`` for each row.

    Texts that are identical after ``normalise`` form a duplicate group; null is treated as empty text.
    Exactly one row per group is kept, even among identical rows: the one with the smallest id, or the
    largest if ``keep_largest`` is set. A null id is kept only if the group has no non-null id. On a
    signature collision, the merge is retried with a new salt for the secondary hash. If
    ``compare_texts`` is false, the collision check is skipped and no text is read twice or shuffled.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    texts = docs.select("doc_id", row_key(), normalise(text_or_empty()).alias("normal"))
    id_cols = spark_partition_id().alias("run"), monotonically_increasing_id().alias(
        "entry"
    )
    for salt in itertools.count():
        entries = staged(
            texts.select("doc_id", "row_key", *_signature("normal", salt), *id_cols)
        )
        groups = staged(
            merge_runs(entries, keep_largest, fan_in).filter(col("group_size") > 1)
        )
        if not compare_texts or _is_collision_free(
            texts, entries.join(groups, _SIGNATURE_COLUMNS, "left_semi"), salt
        ):
            return entries.join(groups, _SIGNATURE_COLUMNS, "left").select(
                "doc_id",
                coalesce("winner.doc_id", "doc_id").alias("keep_id"),
                coalesce("group_size", lit(1)).alias("group_size"),
                coalesce(col("winner.entry") == col("entry"), lit(True)).alias("kept"),
                lower(F.hex("digest")).alias("text_sha256"),
                "row_key",
            )


def drop_exact_duplicates(docs: DataFrame, **options: object) -> DataFrame:
    """Deduplicate ``docs`` using :func:`find_exact_duplicates` with ``options``. Retained rows are unchanged."""
    return apply_copy_counts(docs, find_exact_duplicates(docs, **options), col("kept"))
