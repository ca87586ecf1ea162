"""Compute and apply diffs between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tripflow.operators.joins import broadcast_if_small, keys_to_look_up


def compute_signed_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return rows only in ``before`` (``sign`` -1) or only in ``after`` (``sign`` +1), using null-safe equality."""
    signed = before.withColumn("sign", lit(-1)).unionByName(
        after.withColumn("sign", lit(1))
    )
    return (
        signed.groupBy(*before.columns)
        .agg(F.sum("sign").alias("sign"))
        .filter(col("sign") != 0)
    )


def get_unchanged_rows(
    rows: DataFrame, changes: DataFrame, keys: Sequence[str], first_try: bool = False
) -> DataFrame:
    """Return the rows whose key is not in ``changes``, a :func:`compute_signed_diff` result.

    With ``first_try``, none of the inserted rows can exist yet, so only deleted keys are looked up.
    """
    if first_try:
        stale_keys = broadcast_if_small(changes.filter(col("sign") < 0).select(*keys))
    else:
        stale_keys = keys_to_look_up(changes, keys, rows)
    return rows.join(stale_keys, list(keys), "left_anti")


def apply_changes(
    rows: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply a :func:`compute_signed_diff` result as idempotent upserts and deletes by key.

    Columns missing from ``changes`` are null in the inserted rows.
    """
    unchanged = get_unchanged_rows(rows, changes, keys)
    return unchanged.unionByName(
        changes.filter(col("sign") > 0).drop("sign"), allowMissingColumns=True
    )
