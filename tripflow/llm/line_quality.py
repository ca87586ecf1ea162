"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much text.

Each document is evaluated independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    col,
    greatest,
    length,
    lit,
    lower,
    nvl2,
    regexp_count,
    split,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tripflow.functions.logic import first_matching_label
from tripflow.llm.corpus import WORD_PATTERN, text_or_empty
from tripflow.llm.workers import apply_row_udf, encode_utf8

LineRule = Callable[[Column], Column]

# A document fails the base checks if it has fewer than MIN_WORDS words, or if more than
# MAX_REPEAT_PERCENT percent of its words are in repeated n-grams of REPEAT_WINDOW words.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

SYMBOLS = "#*$%&|<>"

# Common web boilerplate. Only short lines are flagged, since these phrases can also appear in prose.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use of cookies",
    "uses cookies",
)


def is_navigation(line: Column) -> Column:
    """Flag menus and breadcrumbs: lines with two or more separators that average under 40 characters per entry."""
    num_separators = regexp_count(line, lit(" [|>»›•·/] "))
    return (num_separators >= 2) & (
        length(line) < 40 * (num_separators + 1).cast("long")
    )


def is_boilerplate(line: Column) -> Column:
    return (length(line) <= 200) & lower(line).rlike("|".join(BOILERPLATE_PHRASES))


def is_overpunctuated(line: Column) -> Column:
    """Flag lines where three or more symbols or repeated ``!``/``?`` marks make up over 10% of the characters."""
    return regexp_count(line, lit(f"[{SYMBOLS}!?](?<![^!?][!?])")) > greatest(
        length(line) / 10, lit(2)
    )


def is_unpunctuated(line: Column) -> Column:
    """Flag lines that contain no sentence-ending punctuation."""
    return ~line.rlike("[.!?:…。！？।؟]")


def is_shouted(line: Column) -> Column:
    """Flag lines with three or more uppercase words and no lowercase letters."""
    return ~line.rlike(r"\p{Ll}") & (regexp_count(line, lit(r"\p{Lu}{2,}")) >= 3)


LINE_RULES: Mapping[str, LineRule] = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "overpunctuated": is_overpunctuated,
    "unpunctuated": is_unpunctuated,
    "shouted": is_shouted,
}


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by any repeated n-gram, including its first occurrence."""
    ngrams = list(zip(*(islice(words, start, None) for start in range(REPEAT_WINDOW))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(counts.__getitem__, ngrams), np.int64) > 1
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW))))


def measure(text: bytes) -> tuple[int, int, int, int, int]:
    """Count words, code points in words, symbols, duplicate non-blank lines, and words in repeated n-grams."""
    words = text.split()
    lines = list(filter(bytes.strip, text.split(b"\n")))
    word_chars = len(b"".join(words).decode(errors="replace"))
    num_symbols = len(text) - len(text.translate(None, SYMBOLS.encode()))
    return (
        len(words),
        word_chars,
        num_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def clean_lines(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_lost_share: float = 0.3,
) -> DataFrame:
    """Return each row's ``doc_id``, :func:`measure` counts for the original text, filter result and cleaned text.

    A line is removed by the first of ``rules`` that matches it, and ``failed_rules`` lists the rules
    that removed a line. Blank lines are preserved. ``lost_share`` is the fraction of characters
    removed, and ``clean_text`` is the remaining text. ``kept`` is false if ``lost_share`` is strictly
    greater than ``max_lost_share``, or if the document is too short or too repetitive (``base_failed``).
    Null and empty texts have all-zero counts and fail as too short. Duplicate rows get the same result.
    """
    counts_schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

    def label_line(line: Column) -> Column:
        label = when(
            line.rlike(WORD_PATTERN),
            first_matching_label({name: rule(line) for name, rule in rules.items()}),
        )
        return struct(line.alias("text"), label.alias("rule"))

    annotated = docs.select(
        "doc_id",
        length("text").alias("chars"),
        apply_row_udf(measure, counts_schema, encode_utf8()).alias("counts"),
        transform(split(text_or_empty(), "\n"), label_line).alias("lines"),
    )
    lost_chars = aggregate(
        "lines",
        lit(0),
        lambda acc, line: acc + nvl2(line.rule, length(line.text), lit(0)),
    )
    lost_share = zeroifnull(try_divide(lost_chars, col("chars")))
    num_words = col("counts.n_words")
    num_repeated = col("counts.n_repeat_words")
    base_failed = (num_words < MIN_WORDS) | (
        100 * num_repeated > MAX_REPEAT_PERCENT * num_words
    )
    return annotated.select(
        "doc_id",
        "counts.*",
        base_failed.alias("base_failed"),
        (~base_failed & (lost_share <= max_lost_share)).alias("kept"),
        lost_share.alias("lost_share"),
        array_distinct(array_compact("lines.rule")).alias("failed_rules"),
        array_join(
            F.filter("lines", lambda line: line.rule.isNull())["text"], "\n"
        ).alias("clean_text"),
    )
