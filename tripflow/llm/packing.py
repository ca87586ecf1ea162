"""Best-fit bin packing of token chunks into sequences, with large chunks paired first.

At most two chunks longer than a third of the capacity fit in a sequence, so these are paired greedily:
the longest is paired with the longest that still fits. Smaller chunks are packed best-fit decreasing:
longest first, each into the smallest gap that fits.

Chunks of equal length are interchangeable, so the layout is computed from a histogram of lengths and
its size depends only on the capacity. Each chunk then looks up its placement by its row number among
chunks of that length. The corpus is packed globally, as tightly as on a single machine, without
collecting any chunks to the driver.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
)

from tripflow.llm.corpus import unpack_row_struct, row_struct
from tripflow.operators.numbering import with_row_number


class Placement(NamedTuple):
    """Assignment of chunks ``first`` through ``last`` of one length to consecutive sequences, ``each`` per sequence."""

    length: int
    first: int
    last: int
    each: int
    first_sequence: int
    first_offset: int


class _Layout:
    """Bin-packing state, tracked as runs of consecutive sequences that hold the same chunk lengths."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._counts = counts
        self._left = dict(counts)
        self._capacity = capacity
        self._gaps: list[tuple[int, int, int]] = []
        self._opened = 0

    def _open(self, count: int) -> range:
        self._opened += count
        return range(self._opened - count, self._opened)

    def _put(self, length: int, per_seq: int, sequences: range, free_space: int) -> int:
        first = self._counts[length] - self._left[length]
        count = per_seq * len(sequences)
        self.placements.append(
            Placement(
                length,
                first,
                first + count - 1,
                per_seq,
                sequences[0],
                self._capacity - free_space,
            )
        )
        self._left[length] -= count
        return free_space - per_seq * length

    def _offer(self, sequences: range, free_space: int) -> None:
        if sequences and free_space:
            insort(self._gaps, (free_space, sequences.start, sequences.stop))

    def match_large(self) -> None:
        pending = sorted(
            length for length in self._counts if 3 * length > self._capacity
        )
        while pending:
            longest = pending[-1]
            num_candidates = len(pending) - (self._left[longest] == 1)
            num_fitting = bisect_right(
                pending, self._capacity - longest, hi=num_candidates
            )
            pair = [longest, pending[num_fitting - 1]] if num_fitting else [longest]
            sequences = self._open(min(self._left[x] // pair.count(x) for x in pair))
            free_space = self._capacity
            for length in pair:
                free_space = self._put(length, 1, sequences, free_space)
                if not self._left[length]:
                    del pending[bisect_left(pending, length)]
            self._offer(sequences, free_space)

    def fit_small(self) -> None:
        for length in sorted(self._counts, reverse=True):
            while remaining := self._left[length]:
                best_fit_idx = bisect_left(self._gaps, (length,))
                if best_fit_idx == len(self._gaps):
                    self._offer(
                        self._open(max(remaining // (self._capacity // length), 1)),
                        self._capacity,
                    )
                free_space, start, stop = self._gaps.pop(best_fit_idx)
                per_seq = min(free_space // length, remaining)
                filled = range(start, min(stop, start + remaining // per_seq))
                self._offer(filled, self._put(length, per_seq, filled, free_space))
                self._offer(range(filled.stop, stop), free_space)


def plan_layout(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements from the number of chunks of each length.

    Each length starts at most three new runs of sequences, and a run holds at most ``sqrt(2 * capacity)``
    distinct lengths, so the number of placements is bounded regardless of the counts.
    """
    if any(length is None or not 1 <= length <= capacity for length in counts):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    layout = _Layout(counts, capacity)
    layout.match_large()
    layout.fit_small()
    return layout.placements


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both zero-based and gapless, to rows with ``doc_id`` and ``length``.

    Other columns, such as the token ids, are passed through. Duplicate rows count as separate chunks, and
    chunks of equal length are placed in order of partition and id. Empty input produces no sequences.
    """
    numbered = with_row_number(
        chunks.select(row_struct(), "length", "doc_id"), "length", "doc_id"
    )
    counts = dict(numbered.groupBy("length").count().collect())
    schema = pa.schema(dict.fromkeys(Placement._fields, pa.int64()))
    placements = pa.Table.from_pylist(
        [placement._asdict() for placement in plan_layout(counts, capacity)], schema
    )
    layout = chunks.sparkSession.createDataFrame(placements)
    placed = numbered.join(broadcast(layout), "length").filter(
        col("number").between(col("first"), col("last"))
    )
    position_cols = {
        "sequence_id": expr("first_sequence + (number - `first`) DIV `each`"),
        "offset": expr("first_offset + (number - `first`) % `each` * length"),
    }
    return unpack_row_struct(placed.withColumns(position_cols), *position_cols)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus ``doc_ids`` and ``lengths`` for attention masks."""
    chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
