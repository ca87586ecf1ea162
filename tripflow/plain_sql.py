"""Reference SQL queries for validating job results against a second engine.

Each package keeps them in its ``sql`` folder, one file per result, in DuckDB's dialect. They are
written for clarity rather than scale, and no job runs them. A query may select from the input
tables and reference other queries by file name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def definitions() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def _resolve_dependencies(name: str) -> list[str]:
    sources = [
        ref
        for ref in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", definitions()[name])
        if ref in definitions()
    ]
    return [
        *(
            dependency
            for source in sources
            for dependency in _resolve_dependencies(source)
        ),
        name,
    ]


def build_standalone_query(name: str) -> str:
    """Build a query for ``name`` that reads only the input tables, inlining its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{definitions()[cte]})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
