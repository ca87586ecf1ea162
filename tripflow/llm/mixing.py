"""Mixing sources to target weights by systematic sampling.

A source's documents are assigned consecutive intervals whose length is their expected number of copies.
The intervals are shifted by a single random offset, and a document is sampled once per integer in its
interval. Documents are sorted by size, so a source misses its target by less than its longest document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tripflow.llm.corpus import text_or_empty, word_count
from tripflow.llm.verdicts import apply_copy_counts, row_key
from tripflow.operators.joins import broadcast_if_small, join_null_safe
from tripflow.operators.numbering import with_row_number
from tripflow.sources.scratch import staged

_CONTENT_COLUMNS = ("text", "source")

# Expected copies are summed as decimals, which stay exact over any number of documents.
_COPIES_TYPE = "decimal(16, 12)"
_OFFSET_STEPS = 10**12


def weights_by_source(weights: Mapping[str | None, float]) -> Column:
    """Look up weights by source name. ``None`` matches the null source, and unlisted sources get weight 0."""
    cases = [
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return coalesce(*cases, lit(0.0))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to sources sorted by code point, nulls last."""
    position = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    return lit([float(weight) for weight in weights])[position % len(weights)]


def compute_source_targets(
    doc_sizes: DataFrame, weight: Column, total_share: float, max_repeats: float
) -> DataFrame:
    """Return each source's ``source_size`` and ``target``, redistributing any allocation above a source's cap.

    Uses water-filling: sources reach their caps in order of cap-to-weight ratio. For each source,
    assuming all preceding sources are capped gives a candidate level (words per unit of weight) for
    the rest, and the maximum candidate is the actual level. The windows process only one row per source.
    """
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", greatest(weight, lit(0.0)))
    cap = when(col("weight") > 0, col("source_size") * float(max_repeats)).otherwise(
        0.0
    )
    all_sources = Window.partitionBy()
    fill_order = Window.orderBy(try_divide(cap, col("weight")), "source")
    preceding = fill_order.rowsBetween(Window.unboundedPreceding, -1)
    words_left = F.sum("source_size").over(all_sources) * float(
        total_share
    ) - zeroifnull(F.sum(cap).over(preceding))
    weight_left = F.sum("weight").over(all_sources) - zeroifnull(
        F.sum("weight").over(preceding)
    )
    level = zeroifnull(F.max("level").over(all_sources))
    return sources.withColumn("level", try_divide(words_left, weight_left)).select(
        "source", "source_size", least(cap, level * col("weight")).alias("target")
    )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    total_share: float = 1.0,
    max_repeats: float = 4,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row to sample.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies``, ``source`` and ``row_key``.

    Sizes are word counts. A budget of ``total_share`` times the total word count is split across sources
    by ``weight``, an expression over ``source`` and ``source_size``. Each source is capped at
    ``max_repeats`` times its size, and each document at ``ceil(max_repeats)`` copies. Null is treated as
    a regular source. Empty texts have size 0 and are sampled normally, but a source with no words or
    zero weight contributes nothing. Duplicate rows count as separate documents. Ties in size are broken
    by a seeded hash, so the result depends only on the rows and the seed, not on partitioning.
    """
    doc_sizes = staged(
        docs.select(
            "doc_id",
            "source",
            row_key(_CONTENT_COLUMNS),
            word_count(text_or_empty()).alias("size"),
        )
    )
    rate = zeroifnull(try_divide("target", "source_size"))
    offset = pmod(xxhash64(lit(seed), "source"), _OFFSET_STEPS) / _OFFSET_STEPS
    targets = compute_source_targets(doc_sizes, weight, total_share, max_repeats)
    targets = targets.withColumns(
        {"rate": rate.cast(_COPIES_TYPE), "offset": offset.cast(_COPIES_TYPE)}
    )

    # Range-partition on the full sort key to spread a skewed source, or a skewed size within it, across tasks.
    partitioned = doc_sizes.withColumn(
        "draw", xxhash64(lit(seed), "row_key")
    ).repartitionByRange("source", "size", "draw")
    numbered = join_null_safe(
        with_row_number(partitioned, "source", "size", "draw"),
        broadcast_if_small(targets),
        ["source"],
    )
    # The sampling rate is constant within a source, so the prefix sum of expected copies is row number times rate.
    start, end = (
        (col("number") + shift) * col("rate") + col("offset") for shift in (0, 1)
    )
    copies = (floor(end) - floor(start)).cast("long").alias("copies")
    sampled_words = (copies * col("size")).alias("taken")
    return numbered.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        copies,
        "source",
        "row_key",
    )


def mix_sources(docs: DataFrame, weight: Column, **options: float) -> DataFrame:
    """Resample ``docs`` using the copy counts from :func:`plan_mix` with ``options``. Row contents are unchanged."""
    return apply_copy_counts(
        docs, plan_mix(docs, weight, **options), col("copies"), _CONTENT_COLUMNS
    )
