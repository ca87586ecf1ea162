"""Deduplicate passages by hashing paragraphs, lines or the sentences within lines.

Duplicate detection shuffles only digests and offsets. The text is shuffled once, and only if the spans
to remove are too large to broadcast. A very frequent unit is partially aggregated to one row per task
before the shuffle; after that its digest is only a join key, and Spark splits skewed join partitions.

Digests are 128 bits because a trillion units would produce tens of thousands of 64-bit collisions.
Counting by the upper 64 bits filters out the many units that occur once; only the rest are ranked.
"""

from __future__ import annotations

import re
import struct
import unicodedata
from bisect import bisect_left
from functools import partial

import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    lag,
    lit,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from tripflow.llm.workers import apply_row_udf, encode_utf8
from tripflow.operators.joins import broadcast_if_small, join_null_safe
from tripflow.sources.scratch import staged

# Delimiter for each unit type. Line matching misses a passage pasted into the middle of a line;
# "sentence" detects it, and also splits at every line break.
UNIT_DELIMITERS = {
    "paragraph": re.compile(r"\n[^\S\n]*\n+"),
    "line": re.compile(r"\n+"),
    "sentence": re.compile(r"[.!?…]\s+|\n+|[。！？]\s*"),
}

_WORD = re.compile(r"\w+")
_DIGEST_STRUCT = struct.Struct(">qq")
_DIGEST_COLUMNS = ["upper", "lower"]
_UNITS_SCHEMA = "array<struct<upper: long, lower: long, start: int, end: int, words: int, encloses: boolean>>"


def _words(text: str) -> list[str]:
    return _WORD.findall(unicodedata.normalize("NFKC", text).casefold())


def _find_end_offsets(text: str, unit: str) -> list[int]:
    return [*(match.end() for match in UNIT_DELIMITERS[unit].finditer(text)), len(text)]


def _hash_unit(
    normalized: bytes, start: int, end: int, is_enclosing: bool
) -> tuple[int, ...]:
    """Hash a unit. Enclosing units use a separate seed so a line never matches a sentence, even its only one."""
    digest = xxhash.xxh3_128_digest(normalized, seed=int(is_enclosing))
    return (
        *_DIGEST_STRUCT.unpack(digest),
        start,
        end,
        normalized.count(b" ") + 1,
        is_enclosing,
    )


def _hash_enclosing_units(
    text: str, sentences: list[bytes], offsets: list[int]
) -> list[tuple[int, ...]]:
    """Hash the lines and paragraphs enclosing ``sentences``, which start at ``offsets``. A one-line paragraph counts once."""
    spans = {}
    for unit in ("line", "paragraph"):
        first_idx = start = 0
        for end in _find_end_offsets(text, unit):
            if (stop_idx := bisect_left(offsets, end, first_idx)) > first_idx:
                spans[first_idx, stop_idx] = start, end
                first_idx, start = stop_idx, end
    return [
        _hash_unit(b" ".join(sentences[first_idx:stop_idx]), *span, True)
        for (first_idx, stop_idx), span in spans.items()
    ]


def hashed_units(text: bytes, unit: str) -> list[tuple[int, ...]]:
    """Return each unit's digest halves, start, end, word count and whether it encloses sentences.

    Sentences are followed by their enclosing lines and paragraphs. A unit with no words is merged into
    the next. Only the words are hashed, after NFKC normalization and case folding.
    """
    decoded = text.decode(errors="replace")
    units = []
    normalized_units = []
    offsets = []
    start = 0
    cursor = 0
    for end in _find_end_offsets(decoded, unit):
        if normalized := " ".join(_words(decoded[cursor:end])).encode():
            units.append(_hash_unit(normalized, start, end, False))
            normalized_units.append(normalized)
            offsets.append(cursor)
            start = end
        cursor = end
    return (
        units + _hash_enclosing_units(decoded, normalized_units, offsets)
        if unit == "sentence"
        else units
    )


def _remove_spans(
    text: bytes | None, spans: list[dict[str, int]] | None
) -> tuple[str, int] | None:
    """Return the text with ``spans`` removed, and the number of words removed."""
    if spans is None:
        return None
    decoded = text.decode(errors="replace")
    boundaries = [
        0,
        *(span[field] for span in spans for field in ("start", "end")),
        len(decoded),
    ]
    parts = [decoded[start:end] for start, end in zip(boundaries, boundaries[1:])]
    return "".join(parts[::2]), sum(len(_words(part)) for part in parts[1::2])


def find_duplicate_units(units: DataFrame) -> DataFrame:
    """Return the ``units`` whose full digest occurs earlier, ordered by ``rank``, ``document`` and ``start``."""
    duplicate_prefixes = (
        units.groupBy("upper").count().filter(col("count") > 1).select("upper")
    )
    candidates = staged(
        units.join(broadcast_if_small(duplicate_prefixes), "upper", "left_semi")
    )
    sort_key = F.struct(
        col("rank").isNull().alias("unranked"), "rank", "document", "start"
    )
    earliest = staged(
        candidates.groupBy(*_DIGEST_COLUMNS).agg(F.min(sort_key).alias("earliest"))
    )
    return (
        candidates.join(earliest, _DIGEST_COLUMNS)
        .filter(sort_key != col("earliest"))
        .drop(*_DIGEST_COLUMNS, "earliest")
    )


def _find_duplicate_passages(duplicates: DataFrame, min_words: int) -> DataFrame:
    """Return each document's enclosing ``duplicates``, plus runs of other adjacent ones with at least ``min_words`` words."""
    doc_window = Window.partitionBy("rank", "document").orderBy(
        "encloses", "start", "end"
    )
    return (
        duplicates.distinct()
        .withColumn(
            "opens",
            col("encloses") | ~col("start").eqNullSafe(lag("end").over(doc_window)),
        )
        .withColumn("run", count_if("opens").over(doc_window))
        .groupBy("rank", "document", "encloses", "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("words").alias("words"),
        )
        .filter(col("encloses") | (col("words") >= min_words))
        .select("rank", "document", "start", "end")
    )


def _merge_spans(passages: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping ``passages`` into a sorted array of spans per document."""
    doc_window = Window.partitionBy("rank", "document").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        passages.withColumn("opens", col("start") > prev_max_end)
        .withColumn("run", count_if("opens").over(doc_window))
        .groupBy("rank", "document", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("rank", "document")
        .agg(sort_array(collect_list(F.struct("start", "end"))).alias("spans"))
    )


def remove_duplicate_units(
    docs: DataFrame, unit: str = "line", min_words: int = 1, rank: Column | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``removed_spans``, ``removed_words`` and ``removed_chars``.

    A unit's first occurrence in the document with the lowest ``rank`` (default ``doc_id``) is kept.
    Null ranks sort last, and a hash breaks ties. Other occurrences are removed where adjacent duplicates
    total at least ``min_words`` words, which preserves short phrases that recur by chance. With the unit
    "sentence", duplicate lines and paragraphs are also removed, regardless of length. Each span has a
    ``start`` and an exclusive ``end``, in code points of the original text.

    Text with nothing to remove, including null, is returned unchanged; fully removed text becomes an
    empty string. Rows with the same id, rank and text are treated as one document and get the same result.
    """
    if unit not in UNIT_DELIMITERS:
        raise ValueError(f"unit must be one of {', '.join(UNIT_DELIMITERS)}")
    rank_col = col("doc_id") if rank is None else rank
    ranked = docs.select(
        "doc_id",
        "text",
        rank_col.alias("rank"),
        xxhash64("doc_id", "text").alias("document"),
    )
    units_col = apply_row_udf(
        partial(hashed_units, unit=unit), _UNITS_SCHEMA, encode_utf8()
    )
    units = staged(
        ranked.withColumn("units", units_col).select(
            "rank", "document", inline("units")
        )
    )
    spans = broadcast_if_small(
        _merge_spans(_find_duplicate_passages(find_duplicate_units(units), min_words))
    )

    affected_text = when(col("spans").isNotNull(), encode_utf8())
    removal_result = apply_row_udf(
        _remove_spans, "struct<text: string, words: long>", affected_text, "spans"
    )
    removed_spans = coalesce("spans", array())
    return (
        join_null_safe(ranked, spans, ["rank", "document"], "left")
        .withColumn("shortened", removal_result)
        .select(
            "doc_id",
            coalesce("shortened.text", "text").alias("text"),
            removed_spans.alias("removed_spans"),
            zeroifnull("shortened.words").alias("removed_words"),
            aggregate(
                removed_spans, lit(0), lambda acc, span: acc + span.end - span.start
            ).alias("removed_chars"),
        )
    )
