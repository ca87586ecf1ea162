"""Conditional, aggregate and ratio expressions shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, when


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def conditional_counts(conditions: Mapping[str, Column]) -> list[Column]:
    """Return a ``count_if`` aggregate for each condition, aliased to its name."""
    return [count_if(condition).alias(name) for name, condition in conditions.items()]


def sum_or_zero(values: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(values), lit(0))


def percent_of(value: Column | str, total: Column | str) -> Column:
    """Return ``value`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(as_column(value) * 100.0, total)


def percent_above(value: Column | str, baseline: Column | str) -> Column:
    """Return the percentage change from ``baseline`` to ``value``, or null if ``baseline`` is 0."""
    return (try_divide(value, baseline) - 1.0) * 100.0
