"""Geospatial point parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, struct, when

from tripflow.functions.logic import as_column

_DECIMAL = r"([-+]?(?:\d+\.?\d*|\.\d+))"
_POINT = rf"\APOINT ?\({_DECIMAL} {_DECIMAL}\)\z"


def parse_point(text: Column | str) -> Column:
    """Parse a WKT ``POINT (lon lat)`` into ``struct<longitude, latitude>``; return null for any other text."""
    text = as_column(text)
    point = struct(
        regexp_extract(text, _POINT, 1).try_cast("double").alias("longitude"),
        regexp_extract(text, _POINT, 2).try_cast("double").alias("latitude"),
    )
    return when(text.rlike(_POINT), point)
