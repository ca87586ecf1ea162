"""Apply per-row decisions computed on a narrow projection back to the full documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    xxhash64,
)

from tripflow.llm.corpus import unpack_row_struct, row_struct
from tripflow.operators.joins import broadcast_if_small
from tripflow.operators.numbering import with_row_number


def row_key(content_cols: Sequence[str] = ("text",)) -> Column:
    """Build a join key from hashes of the id and ``content_cols``, so it works even with null or duplicate ids."""
    hash_inputs = [
        expr for name in content_cols for expr in (col(name), col(name).isNull())
    ]
    return struct(
        xxhash64("doc_id").alias("id"), xxhash64(*hash_inputs).alias("content")
    ).alias("row_key")


def apply_copy_counts(
    docs: DataFrame,
    decisions: DataFrame,
    copies: Column,
    content_cols: Sequence[str] = ("text",),
) -> DataFrame:
    """Emit each row of ``docs`` ``copies`` times; a count of zero drops the row.

    ``decisions`` must have one row, with its :func:`row_key`, per row of ``docs``. Only decisions that
    change a row count are joined, so the text is shuffled only if those are too large to broadcast.
    Copies are distributed as evenly as possible among rows with the same key.
    """
    totals = decisions.groupBy("row_key").agg(
        F.sum(copies.cast("long")).alias("copies"), count("*").alias("rows")
    )
    changes = broadcast_if_small(totals.filter(col("copies") != col("rows")))
    joined = docs.select(row_struct(), row_key(content_cols)).join(
        changes, "row_key", "left"
    )

    base_copies = coalesce(F.expr("copies DIV rows"), lit(1))
    remainder = coalesce(col("copies") % col("rows"), lit(0))
    with_counts = joined.filter(remainder == 0).select(
        "row", base_copies.alias("times")
    )
    if not changes.filter(remainder > 0).isEmpty():
        numbered = with_row_number(joined.filter(remainder > 0), "row_key")
        with_counts = with_counts.union(
            numbered.select(
                "row", base_copies + (col("number") < remainder).cast("long")
            )
        )
    return unpack_row_struct(
        with_counts.select(
            "row", explode(array_repeat(lit(0), col("times").cast("int")))
        )
    )
