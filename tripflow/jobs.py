"""Registry of jobs by name. A job is a public function whose first two parameters are ``spark`` and ``data_dir``."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tripflow.analytics import demand, market, ranges, shifts, utilization
from tripflow.evidence import pages, records, searches
from tripflow.forecast import daily, features, planning, scoring
from tripflow.plans import build, delivery, ingest, tables
from tripflow.profiling import duplicates, sketches, summaries, thresholds
from tripflow.quality import audits
from tripflow.streaming import landing, trips, vehicles
from tripflow.streaming.inbox import StreamJob

_MODULES = (
    *(build, ingest, tables, delivery),
    audits,
    *(summaries, sketches, duplicates, thresholds),
    *(demand, market, utilization, ranges, shifts),
    *(features, daily, planning, scoring),
    *(searches, pages, records),
    *(landing, trips, vehicles),
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}

STREAM_JOBS: dict[str, StreamJob] = {
    "land_trips": landing.land_trips,
    "monitor_quality": landing.monitor_quality,
    "upsert_trips": trips.upsert_trips,
    "track_demand": trips.track_demand,
    "track_blocks": vehicles.track_blocks,
    "raise_alerts": vehicles.raise_alerts,
}
