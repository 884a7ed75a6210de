"""CSV round trip, gated append, versioned replace and load validation."""

import os
import tempfile
from decimal import Decimal

from builders import tables, ts
from helpers import as_rows
from hirescope.sources import export
from hirescope.sources import tables as store


def scratch():
    return tempfile.mkdtemp(prefix="hirescope-test-")


def test_csv_round_trip_keeps_spaces_quotes_and_line_breaks(spark):
    # Made-up values chosen to stress the CSV layout.
    t = tables(spark, cands=[
        {"email": " lead@example.test", "first_name": 'Ann "AJ"', "last_name": "Lee, Jr"},
        {"email": "trail@example.test  ", "current_title": "line one\nline two", "phone": ""},
    ], apps=[{"referral_employee_name": None, "applied_at": ts(2024, 1, 2, 3, 4, 5, 678901)}])
    out = scratch()
    stats = {r["table_name"]: (r["rows"], r["bytes"]) for r in export.export_tables_csv(t, out).collect()}
    assert stats["candidates"][0] == 2 and stats["candidates"][1] > 0
    for name, df in t.by_name().items():
        back = store.read_table(spark, name, os.path.join(out, name), "csv")
        assert as_rows(back.collect()) == as_rows(df.collect()), name


def test_append_writes_nothing_when_a_row_is_invalid(spark):
    t = tables(spark, cands=[{}], reqs=[{}], apps=[{}, {"candidate_id": 99}])
    target = os.path.join(scratch(), "applications")
    parents = {"candidates": t.cands, "job_requisitions": t.reqs}
    row = store.append_table(t.apps, "applications", target, parents).first()
    assert (row["rows_offered"], row["rows_invalid"], row["rows_appended"]) == (2, 1, 0)
    assert not os.path.exists(target)
    ok = store.append_table(t.apps.where("candidate_id = 1"), "applications", target, parents).first()
    assert ok["rows_appended"] == 1
    again = store.append_table(t.apps.where("candidate_id = 1"), "applications", target, parents).first()
    assert again["rows_invalid"] == 1 and store.read_table(spark, "applications", target).count() == 1


def test_replace_keeps_exactly_the_given_rows(spark):
    t = tables(spark, apps=[{}], offers=[{"base_salary": Decimal("1.00")}, {"base_salary": Decimal("2.00")}])
    target = os.path.join(scratch(), "offers")
    assert store.replace_table(t.offers, "offers", target).count() == 2
    assert store.replace_table(t.offers.limit(1), "offers", target).count() == 1
    assert store.replace_table(t.offers.limit(1), "offers", target).count() == 1
    assert len(store.committed_versions(spark, target)) == 3


def test_validate_load_reasons(spark):
    t = tables(
        spark,
        reqs=[{"req_code": "REQ-1"}, {"req_code": "req-1 "}, {"status": "paused"}],
        cands=[{"email": "x" * 255}],
        apps=[{"candidate_id": 1, "requisition_id": 7}],
    )
    got = {(r["table_name"], r["id"], r["reason"]) for r in store.validate_load(t).collect()}
    assert ("job_requisitions", 1, "unique:req_code") in got and ("job_requisitions", 2, "unique:req_code") in got
    assert ("job_requisitions", 3, "enum:status") in got
    assert ("candidates", 1, "length:email") in got
    assert ("applications", 1, "fk:requisition_id") in got
    assert ("applications", 1, "fk:candidate_id") not in got


def test_report_export_writes_one_named_file_per_report(spark):
    t = tables(spark, reqs=[{"status": "filled", "opened_at": ts(2024, 1, 1)}],
               apps=[{"status": "hired", "applied_at": ts(2024, 1, 3)}])
    out = scratch()
    manifest = {r["report"]: r for r in export.export_reports_csv(t, out).collect()}
    assert len(manifest) == 32 and all(r["status"] == "ok" for r in manifest.values())
    files = sorted(f for f in os.listdir(out) if f.endswith(".csv"))
    assert files == sorted(r["file_name"] for r in manifest.values())
    with open(os.path.join(out, manifest["ttf_overall"]["file_name"])) as fh:
        assert fh.readline().strip() == "filled_requisitions,avg_days_to_fill,p25_days,median_days,p75_days"


def test_conform_casts_defaults_and_new_ids(spark):
    import datetime as dt

    # Made-up raw rows: one with an id, two without, one with an unconvertible headcount.
    raw = spark.createDataFrame(
        [("7", "REQ-A", "Analyst", "full_time", "mid", "3"), (None, "REQ-B", "Clerk", "contract", "entry", "x"),
         (None, "REQ-C", "Lead", "full_time", "senior", None)],
        "id string, req_code string, title string, employment_type string, seniority_level string, headcount string")
    as_of = dt.datetime(2025, 11, 1)
    out = {r["req_code"]: r for r in store.conform(raw, "job_requisitions", as_of, id_floor=100).collect()}
    assert out["REQ-A"]["id"] == 7 and out["REQ-A"]["headcount"] == 3 and out["REQ-A"]["status"] == "draft"
    assert sorted([out["REQ-B"]["id"], out["REQ-C"]["id"]]) == [101, 102]
    assert out["REQ-B"]["headcount"] is None and out["REQ-C"]["salary_currency"] == "USD"
    assert out["REQ-C"]["created_at"] == as_of and out["REQ-C"]["opened_at"] is None


def test_repeated_and_missing_ids_are_reported_once_and_stop_an_append(spark):
    t = tables(spark, cands=[{"id": 1}, {"id": 1, "email": "second@example.test"}, {"id": None, "email": "x@example.test"}])
    got = sorted((str(r["id"]), r["reason"]) for r in store.validate_rows(t.cands, "candidates").collect())
    assert got == [("1", "unique:id"), ("None", "not_null:id")]
    target = os.path.join(scratch(), "candidates")
    assert store.append_table(t.cands.where("email <> 'second@example.test' and id = 1"), "candidates", target).first()[
        "rows_appended"] == 1
    again = store.append_table(t.cands.where("email = 'second@example.test'"), "candidates", target).first()
    assert (again["rows_invalid"], again["rows_appended"]) == (1, 0)
