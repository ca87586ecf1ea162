"""Match each row to the first applicable rule in an ordered list of substring rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    col,
    collect_list,
    concat,
    contains,
    explode,
    flatten,
    get,
    length,
    lit,
    sequence,
    struct,
    substring,
    transform,
)

from tripflow.functions.logic import any_of

MAX_INLINE_RULES = 1000
_ANCHOR_LENGTH = 4


def _extract_ngrams(text: str) -> Column:
    """Return all substrings of up to ``_ANCHOR_LENGTH`` characters, including the empty string."""
    positions = sequence(lit(1), length(text) + 1)
    lengths = range(_ANCHOR_LENGTH + 1)
    return flatten(
        transform(
            positions, lambda pos: array(*[substring(text, pos, n) for n in lengths])
        )
    )


def with_first_matching_rule(
    df: DataFrame,
    id_col: str,
    text_cols: Sequence[str],
    rules: DataFrame,
    max_inline_rules: int = MAX_INLINE_RULES,
) -> DataFrame:
    """Add ``rule``, the row of ``rules`` with the lowest ``rule_id`` whose ``needle`` occurs in any of ``text_cols``.

    A small rule set is sent to every task as a single array. A larger one is joined on the prefix
    of ``needle``, so each row is compared only with candidate rules.
    """
    rule = struct("rule_id", *[name for name in rules.columns if name != "rule_id"])

    def matches_rule(candidate: Column) -> Column:
        return any_of(contains(text, candidate["needle"]) for text in text_cols)

    if rules.count() <= max_inline_rules:
        sorted_rules = rules.select(array_sort(collect_list(rule))).scalar()
        with_rules = df.withColumn("rule", sorted_rules)
        return with_rules.withColumn("rule", get(F.filter("rule", matches_rule), 0))

    ngrams = explode(array_distinct(concat(*map(_extract_ngrams, text_cols))))
    rules_by_prefix = rules.select(
        substring("needle", 1, _ANCHOR_LENGTH).alias("_anchor"), rule.alias("rule")
    )
    first_matches = (
        df.select(id_col, *text_cols, ngrams.alias("_anchor"))
        .join(rules_by_prefix, "_anchor")
        .filter(matches_rule(col("rule")))
        .groupBy(id_col)
        .agg(F.min("rule").alias("rule"))
    )
    return df.join(first_matches, id_col, "left")
