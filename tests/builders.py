"""Small hand-built tables for tests.  All names, emails and values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from hirescope.schema import SPECS, Tables

DEFAULTS = {
    "job_requisitions": {"req_code": None, "title": "Engineer", "employment_type": "full_time",
                         "seniority_level": "mid", "status": "open", "headcount": 1, "salary_currency": "USD"},
    "candidates": {"first_name": "Ann", "last_name": "Lee", "email": None, "location_country": "US"},
    "applications": {"candidate_id": 1, "requisition_id": 1, "source": "job_board", "status": "active",
                     "applied_at": dt.datetime(2024, 1, 1)},
    "pipeline_stages": {"application_id": 1, "stage_name": "applied", "stage_order": 1,
                        "entered_at": dt.datetime(2024, 1, 1), "outcome": "pending"},
    "offers": {"application_id": 1, "offer_version": 1, "status": "sent", "currency": "USD"},
}
AUDIT = dt.datetime(2024, 1, 1)


def frame(spark: SparkSession, name: str, rows: list[dict]):
    spec = SPECS[name]
    full = []
    for i, r in enumerate(rows, start=1):
        row = {"id": i, "created_at": AUDIT, "updated_at": AUDIT, **DEFAULTS[name], **r}
        if name == "job_requisitions" and row["req_code"] is None:
            row["req_code"] = f"REQ-2024-{row['id']:04d}"
        if name == "candidates" and row["email"] is None:
            row["email"] = f"person{row['id']}@example.test"
        full.append(tuple(row.get(c) for c in spec.columns))
    return spark.createDataFrame(full, spec.schema)


def tables(spark: SparkSession, reqs=(), cands=(), apps=(), stages=(), offers=()) -> Tables:
    return Tables(
        frame(spark, "job_requisitions", list(reqs)),
        frame(spark, "candidates", list(cands)),
        frame(spark, "applications", list(apps)),
        frame(spark, "pipeline_stages", list(stages)),
        frame(spark, "offers", list(offers)),
    )


def ts(*parts) -> dt.datetime:
    return dt.datetime(*parts)
