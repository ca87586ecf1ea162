"""Compute unions of time intervals, counting overlapping time once.

Intervals are half-open ``[start, end)`` ranges in whole seconds. They are split into fixed-length
slices (e.g. a day or an hour) and aggregated to one row per distinct second before any window
function runs. This bounds the size of a window partition by the number of seconds in a slice,
regardless of how many intervals share a key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from tripflow.operators.joins import is_large_input

# Maps each measure column of the intervals to its aggregate function (F.sum, F.max, F.min).
Measures = Mapping[str, Callable[[Column | str], Column]]

_SLICES_PER_CHUNK = 10_000
_INTERVALS_PER_TASK = 100_000


def _slice_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, "slice_start").orderBy("at")


def _build_aggregations(measures: Measures | None) -> list[Column]:
    return [agg_fn(name).alias(name) for name, agg_fn in (measures or {}).items()]


def explode_by_slice(intervals: DataFrame, slice_seconds: int) -> DataFrame:
    """Explode each interval into one row per slice that it starts in or overlaps, adding ``slice_start``.

    Long intervals are split into chunks first to limit the size of the intermediate arrays.
    """
    first = col("start")
    last = greatest("start", col("end") - 1)
    slice_size, chunk_size = (
        lit(slice_seconds * num_slices).cast("long")
        for num_slices in (1, _SLICES_PER_CHUNK)
    )
    slice_starts = sequence(
        "_stretch", least(last, col("_stretch") + chunk_size - 1), slice_size
    )
    return (
        intervals.withColumn(
            "_stretch",
            explode(sequence(first - pmod(first, slice_size), last, chunk_size)),
        )
        .withColumn("slice_start", explode(slice_starts))
        .drop("_stretch")
    )


@dataclass(frozen=True)
class _TaskSizing:
    """Partition count targeting a fixed number of intervals per task.

    Spark sizes tasks by compressed bytes, but these narrow rows are over twenty times larger in memory.
    ``count`` is 0 for small inputs, which leaves partitioning to Spark. ``is_crowded`` flags skew:
    a single key has more intervals in one slice than the per-task target.
    """

    count: int = 0
    is_crowded: bool = False

    @classmethod
    def of(
        cls, intervals: DataFrame, keys: Sequence[str], slice_seconds: int
    ) -> _TaskSizing:
        if not keys or not is_large_input(intervals):
            return cls()
        slice_counts = (
            explode_by_slice(intervals, slice_seconds)
            .groupBy(*keys, "slice_start")
            .count()
        )
        total_rows, max_slice_rows = slice_counts.agg(
            F.sum("count"), F.max("count")
        ).first()
        if not total_rows:
            return cls()
        num_tasks = max(
            total_rows // _INTERVALS_PER_TASK + 1,
            intervals.sparkSession.sparkContext.defaultParallelism,
        )
        return cls(num_tasks, max_slice_rows > _INTERVALS_PER_TASK)

    def deal(self, rows: DataFrame, *keys: str) -> DataFrame:
        return rows.repartition(self.count, *keys) if self.count else rows


def depth_steps(
    intervals: DataFrame,
    keys: Sequence[str],
    slice_seconds: int,
    measures: Measures | None = None,
) -> DataFrame:
    """Count each key's concurrent intervals over time, as a step function per slice.

    Returns one row per key, ``slice_start`` and second (``at``) where an interval starts or ends.
    ``depth`` is the number of intervals open from ``at`` to the next row (``until``), and ``change``
    is the change in depth. ``begun`` counts the intervals that start at this second, and ``carried``
    those carried over from the previous slice. ``measures`` are aggregated at the second their
    interval starts; a zero-length interval contributes to the measures but not to the depth.
    """
    return _compute_steps(
        intervals,
        keys,
        slice_seconds,
        measures,
        _TaskSizing.of(intervals, keys, slice_seconds),
    )


def _compute_steps(
    intervals: DataFrame,
    keys: Sequence[str],
    slice_seconds: int,
    measures: Measures | None,
    sizing: _TaskSizing,
) -> DataFrame:
    """Compute depth steps, repartitioning first to save a shuffle. Skewed input is pre-aggregated by second."""
    sliced = explode_by_slice(intervals, slice_seconds)
    slice_start = col("slice_start")
    depth_delta = when(col("end") > col("start"), 1).otherwise(0)
    is_first_slice = col("start") >= slice_start
    is_start_event = col("_opening") & is_first_slice
    event_time = when(col("_opening"), greatest("start", slice_start)).otherwise(
        least(greatest("start", "end"), slice_start + slice_seconds)
    )
    steps = (
        (sliced if sizing.is_crowded else sizing.deal(sliced, *keys, "slice_start"))
        .withColumn("_opening", explode(lit([True, False])))
        .groupBy(*keys, "slice_start", event_time.alias("at"))
        .agg(
            F.sum(when(col("_opening"), depth_delta).otherwise(-depth_delta)).alias(
                "change"
            ),
            F.sum(when(is_start_event, depth_delta).otherwise(0)).alias("begun"),
            count_if(col("_opening") & ~is_first_slice).alias("carried"),
            *[
                agg_fn(when(is_start_event, col(name))).alias(name)
                for name, agg_fn in (measures or {}).items()
            ],
        )
    )
    return (
        sizing.deal(steps, *keys, "slice_start") if sizing.is_crowded else steps
    ).withColumns(
        {
            "depth": F.sum("change").over(
                _slice_window(keys).rowsBetween(Window.unboundedPreceding, 0)
            ),
            "until": lead("at").over(_slice_window(keys)),
        }
    )


def covered_seconds(start_offset: int = 0, end_offset: int | None = None) -> Column:
    """Sum the covered seconds in :func:`depth_steps` output, optionally only between two offsets into the slice."""
    start = greatest("at", col("slice_start") + start_offset)
    end = (
        col("until")
        if end_offset is None
        else least("until", col("slice_start") + end_offset)
    )
    return F.sum(when((col("depth") > 0) & (end > start), end - start).otherwise(0))


def merge_within_slices(
    intervals: DataFrame,
    keys: Sequence[str],
    slice_seconds: int,
    join_touching: bool = True,
    measures: Measures | None = None,
) -> DataFrame:
    """Merge each key's non-empty intervals into disjoint intervals, split at slice boundaries.

    Returns ``slice_start``, ``start``, ``end``, ``members`` (the number of input intervals that start
    in the merged interval), ``carried``, ``max_depth`` and the measures.
    """
    return _pieces(
        depth_steps(intervals, keys, slice_seconds, measures),
        keys,
        join_touching,
        measures,
    )


def _pieces(
    steps: DataFrame,
    keys: Sequence[str],
    join_touching: bool,
    measures: Measures | None,
) -> DataFrame:
    previous_depth = col("depth") - col("change")
    spanning_depth = col("depth") - col("begun") - col("carried")
    is_segment_start = (previous_depth if join_touching else spanning_depth) == 0
    running_window = _slice_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    return (
        steps.filter(col("depth") > 0)
        .withColumn(
            "start", F.max(when(is_segment_start, col("at"))).over(running_window)
        )
        .groupBy(*keys, "slice_start", "start")
        .agg(
            F.max("until").alias("end"),
            F.sum("begun").alias("members"),
            F.sum("carried").alias("carried"),
            F.max("depth").alias("max_depth"),
            *_build_aggregations(measures),
        )
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    slice_seconds: int,
    join_touching: bool = True,
    measures: Measures | None = None,
) -> DataFrame:
    """Merge each key's non-empty intervals into maximal ones: ``start``, ``end``, ``members``, ``max_depth``.

    If ``join_touching`` is false, only overlapping intervals are merged, not adjacent ones.
    ``slice_seconds`` controls parallelism and does not affect the result: segments that touch a
    slice boundary (at most two per slice) are shuffled by key and merged in a second pass.
    """
    sizing = _TaskSizing.of(intervals, keys, slice_seconds)
    segments = _pieces(
        _compute_steps(intervals, keys, slice_seconds, measures, sizing),
        keys,
        join_touching,
        measures,
    )
    slice_start = col("slice_start")
    is_interior = (col("start") > slice_start) & (
        col("end") < slice_start + slice_seconds
    )
    window = Window.partitionBy(*keys, "_own_slice").orderBy("start")
    is_continuation = (
        col("start").eqNullSafe(lag("end").over(window))
        if join_touching
        else col("carried") > 0
    )
    return (
        sizing.deal(
            segments.withColumn("_own_slice", when(is_interior, slice_start)),
            *keys,
            "_own_slice",
        )
        .withColumn("_head", when(~is_continuation, col("start")))
        .withColumn(
            "start",
            F.max("_head").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*keys, "_own_slice", "start")
        .agg(
            F.max("end").alias("end"),
            F.sum("members").alias("members"),
            F.max("max_depth").alias("max_depth"),
            *_build_aggregations(measures),
        )
        .drop("_own_slice")
    )
