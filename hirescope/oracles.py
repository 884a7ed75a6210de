"""Reference SQL for DuckDB, keyed by query name.

Each ``plans/sql/<query>.sql`` states what one query returns in plain SQL
(row numbers, repeated joins) over views named after the tables, so tests can
check the DataFrame plans against an independent formulation.
"""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    folder = resources.files("hirescope.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}


ORACLES: dict[str, str] = _load()
