"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ("job_requisitions", "candidates", "applications", "pipeline_stages", "offers", "stage_feed")


def normalise(value):
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def as_rows(rows) -> list[tuple]:
    out = [tuple(normalise(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def duckdb_rows(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return as_rows(con.execute(sql).fetchall())
