"""Dictionary encoding of long, frequently repeated values to reduce shuffle and sort size.

Parquet stores such a value once per file, but a shuffle or sort includes it in every row. Each value
is encoded as its 8-byte hash, and only after checking that there are no hash collisions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, isnull, when, xxhash64

from tripflow.operators.joins import checkpoint_and_measure, is_large_input
from tripflow.session import map_concurrently

Transform = Callable[[DataFrame], DataFrame]


def _code(columns: Sequence[str]) -> Column:
    # xxhash64 skips nulls, so include a null indicator for each column.
    return xxhash64(*columns, *map(isnull, columns))


@dataclass(frozen=True)
class _EncodingDictionary:
    """A dictionary whose ``entries`` map each distinct combination of values in ``columns`` to a ``_code``."""

    columns: Sequence[str]
    entries: DataFrame
    is_small: bool

    @classmethod
    def of(cls, rows: DataFrame, columns: Sequence[str]) -> _EncodingDictionary:
        entries = rows.select(*columns).distinct().withColumn("_code", _code(columns))
        return cls(columns, *checkpoint_and_measure(entries))

    def is_unambiguous(self) -> bool:
        return self.entries.groupBy("_code").count().filter(col("count") > 1).isEmpty()

    @property
    def _code_column(self) -> str:
        return f"_code_of_{self.columns[0]}"

    @property
    def _fractions(self) -> list[str]:
        return [
            name for name, dtype in self.entries.dtypes if dtype in ("float", "double")
        ]

    def encode(self, rows: DataFrame) -> DataFrame:
        """Replace the columns with their code. Float zeros stay in the row because grouping normalizes -0.0 to 0.0."""
        zero_cols = [
            when(col(name) == 0, col(name)).alias(f"_zero_{name}")
            for name in self._fractions
        ]
        return rows.select(
            "*", _code(self.columns).alias(self._code_column), *zero_cols
        ).drop(*self.columns)

    def decode(self, rows: DataFrame) -> DataFrame:
        entries = broadcast(self.entries.withColumnRenamed("_code", self._code_column))
        restored_floats = {
            name: coalesce(f"_zero_{name}", name) for name in self._fractions
        }
        return rows.join(entries, self._code_column, "left").withColumns(
            restored_floats
        )


def moved_as_codes(
    rows: DataFrame, column_groups: Sequence[Sequence[str]], shuffle: Transform
) -> DataFrame:
    """Apply ``shuffle``, which must only redistribute rows, with each column group encoded as a single code.

    Decoding uses a broadcast join, which preserves the partitioning produced by ``shuffle``. A group
    with too many distinct values to broadcast is left unencoded.
    """
    if not is_large_input(rows):
        return shuffle(rows)

    def try_build_dictionary(columns: Sequence[str]) -> _EncodingDictionary | None:
        dictionary = _EncodingDictionary.of(rows, columns)
        return (
            dictionary if dictionary.is_small and dictionary.is_unambiguous() else None
        )

    dictionaries = [
        d
        for d in map_concurrently(
            rows.sparkSession, try_build_dictionary, column_groups
        )
        if d
    ]
    shuffled = shuffle(
        reduce(lambda df, dictionary: dictionary.encode(df), dictionaries, rows)
    )
    return reduce(
        lambda df, dictionary: dictionary.decode(df), dictionaries, shuffled
    ).select(*rows.columns)


def try_encoded_broadcast_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Left join ``rows`` to ``lookup``, which must contain each combination of ``keys`` in ``rows`` exactly once.

    The lookup is broadcast with its join keys encoded, so ``rows`` is not shuffled. Return ``None``
    if it is still too large to broadcast or has a hash collision.
    """
    dictionary = _EncodingDictionary(
        keys,
        *checkpoint_and_measure(lookup.withColumn("_code", _code(keys)).drop(*keys)),
    )
    if not dictionary.is_small or not dictionary.is_unambiguous():
        return None
    return rows.join(
        broadcast(dictionary.entries), _code(keys) == col("_code"), "left"
    ).drop("_code")


def transform_with_encoded_key(rows: DataFrame, key: str, work: Transform) -> DataFrame:
    """Apply ``work`` to ``rows`` with ``key`` encoded. ``work`` must use the key only for equality and null checks.

    If the result contains ``key``, it is decoded with a regular join, which works at any cardinality.
    """
    if (
        not is_large_input(rows)
        or not (dictionary := _EncodingDictionary.of(rows, [key])).is_unambiguous()
    ):
        return work(rows)
    result = work(rows.withColumn(key, when(col(key).isNotNull(), _code([key]))))
    if key not in result.columns:
        return result
    entries = (
        dictionary.entries.hint("shuffle_hash")
        if dictionary.is_small
        else dictionary.entries
    )
    return (
        result.withColumnRenamed(key, "_code")
        .join(entries, "_code", "left")
        .select(*result.columns)
    )
