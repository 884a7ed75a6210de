"""Stage-feed conformance, and results that do not depend on arrival batching."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from builders import tables, ts
from helpers import as_rows
from hirescope import entrypoints
from hirescope.schema import STAGE_FEED_SCHEMA
from hirescope.sources import tables as store
from hirescope.streaming import feed


def raw(spark, rows):
    full = []
    for r in rows:
        base = {"event_id": None, "stage_id": 1, "application_id": 1, "stage_name": "applied", "stage_order": 1,
                "entered_at": "2025-11-02 10:00:00", "exited_at": None, "outcome": None, "interviewer_name": None,
                "scorecard_rating": None, "notes": None, "source_system": "ats",
                "changed_at": dt.datetime(2025, 11, 2, 10), "received_at": dt.datetime(2025, 11, 2, 11)}
        base.update(r)
        full.append(tuple(base[f.name] for f in STAGE_FEED_SCHEMA.fields))
    return spark.createDataFrame(full, STAGE_FEED_SCHEMA)


def test_conform_values_and_bad_fields(spark):
    df = raw(spark, [
        {"event_id": "e1", "stage_name": "  Panel Interview ", "entered_at": "2025-11-02T10:00:00Z", "outcome": ""},
        {"event_id": "e2", "stage_name": "lunch", "entered_at": "2025-02-30 10:00:00", "exited_at": "N/A",
         "outcome": "ADVANCED", "scorecard_rating": "Strong Yes"},
    ])
    rows = {r["event_id"]: r for r in feed.conformed_view(df).collect()}
    assert rows["e1"]["stage_name"] == "panel_interview" and rows["e1"]["outcome"] == "pending"
    assert rows["e1"]["entered_at"] == dt.datetime(2025, 11, 2, 10) and rows["e1"]["bad_fields"] == []
    assert rows["e2"]["stage_name"] is None and rows["e2"]["outcome"] == "advanced"
    assert rows["e2"]["scorecard_rating"] == "strong_yes"
    assert rows["e2"]["bad_fields"] == ["stage_name", "entered_at", "exited_at"]


def test_upsert_latest_change_and_quarantine(spark):
    t = tables(spark, apps=[{}], stages=[{"stage_name": "applied"}])
    landed = feed.conform_stage_feed(raw(spark, [
        {"event_id": "a", "stage_id": 1, "outcome": "advanced", "changed_at": dt.datetime(2025, 11, 2)},
        {"event_id": "b", "stage_id": 1, "outcome": "rejected", "changed_at": dt.datetime(2025, 11, 3)},
        {"event_id": "b", "stage_id": 1, "outcome": "rejected", "changed_at": dt.datetime(2025, 11, 3),
         "received_at": dt.datetime(2025, 11, 9)},
        {"event_id": "c", "stage_id": 2, "stage_name": "recruiter_screen"},
        {"event_id": "d", "stage_id": 3, "application_id": 42},
    ]))
    stages, quarantine = feed.upsert_stages(t.stages, landed, t.apps)
    got = {r["id"]: (r["stage_name"], r["outcome"]) for r in stages.collect()}
    assert got == {1: ("applied", "rejected"), 2: ("recruiter_screen", "pending")}
    assert [(r["event_id"], r["reasons"]) for r in quarantine.collect()] == [("d", ["unknown_application"])]


def test_stream_landing_gives_the_same_result_for_any_batching(spark):
    src = tempfile.mkdtemp(prefix="hirescope-feed-")
    rows = [{"event_id": f"e{i}", "stage_id": i, "received_at": dt.datetime(2025, 11, 1 + i % 9, 12),
             "changed_at": dt.datetime(2025, 11, 1 + i % 5, 9)} for i in range(30)]
    delivered = raw(spark, rows + rows[:4]).toArrow()
    # Five flat files, as a feed drop folder would hold them.
    for i in range(5):
        pq.write_table(delivered.slice(i * 7, 7), os.path.join(src, f"chunk{i}.parquet"))
    apps = tables(spark, apps=[{"applied_at": dt.datetime(2025, 11, 3)}]).apps
    results, checks = [], []
    for per_trigger in (1, 100):
        work = tempfile.mkdtemp(prefix="hirescope-land-")
        streamed = feed.stream_stage_changes_by_day(spark, src, work, max_files_per_trigger=per_trigger)
        results.append(as_rows(streamed.collect()))
        # A second run against the same checkpoint finds nothing new and repeats nothing.
        again = feed.stream_stage_changes_by_day(spark, src, work)
        assert as_rows(again.collect()) == results[-1]
        assert feed.read_landed(spark, f"{work}/landed").count() == 34
        batch = as_rows(feed.stage_changes_by_day(feed.read_landed(spark, f"{work}/landed")).collect())
        assert results[-1] == batch
        work2 = tempfile.mkdtemp(prefix="hirescope-checks-")
        streamed_checks = feed.stream_feed_quality_by_day(spark, src, apps, work2, max_files_per_trigger=per_trigger)
        landed2 = feed.read_landed(spark, f"{work2}/landed")
        assert as_rows(streamed_checks.collect()) == as_rows(feed.feed_quality_by_day(landed2, apps).collect())
        checks.append(as_rows(streamed_checks.collect()))
    assert results[0] == results[1] and checks[0] == checks[1]
    assert sum(r[2] + r[3] for r in results[0]) == 30


def test_repeat_deliveries_counted_on_their_own_day(spark):
    rows = [{"event_id": "e1", "received_at": dt.datetime(2025, 11, 2, 11)},
            {"event_id": "e1", "received_at": dt.datetime(2025, 11, 2, 12)},
            {"event_id": "e1", "received_at": dt.datetime(2025, 11, 4, 9)},
            {"event_id": "e2", "received_at": dt.datetime(2025, 11, 3, 9)}]
    landed = feed.conform_stage_feed(raw(spark, rows))
    got = {(r["received_date"], r["events"]) for r in feed.repeat_deliveries_by_day(landed).collect()}
    assert got == {(dt.date(2025, 11, 2), 1), (dt.date(2025, 11, 4), 1)}
    firsts = {r["event_id"]: r["first_received_at"] for r in feed.first_deliveries(landed).collect()}
    assert firsts == {"e1": dt.datetime(2025, 11, 2, 11), "e2": dt.datetime(2025, 11, 3, 9)}


def stored_tables(spark, parts):
    """A tables folder whose feed has three changes; it is a folder of ``parts`` files, or one file if 0."""
    folder = tempfile.mkdtemp(prefix="hirescope-tables-")
    t = tables(spark, reqs=[{}], cands=[{}], apps=[{}], stages=[{}])
    for name, df in t.by_name().items():
        df.write.parquet(f"{folder}/{name}.parquet")
    changes = raw(spark, [{"event_id": f"e{i}", "stage_id": i, "outcome": "advanced"} for i in (1, 2)]
                  + [{"event_id": "e3", "stage_id": 3, "application_id": 42}])
    if parts:
        changes.repartition(parts).write.parquet(f"{folder}/stage_feed.parquet")
    else:
        pq.write_table(changes.toArrow(), f"{folder}/stage_feed.parquet")
    return folder


@pytest.mark.parametrize("parts", [0, 3])
def test_ingest_reads_a_feed_of_one_file_or_many(spark, parts):
    stages = entrypoints.ingest_stage_feed(spark, stored_tables(spark, parts))
    assert sorted((r["id"], r["outcome"]) for r in stages.collect()) == [(1, "advanced"), (2, "advanced")]


def test_nightly_refresh_takes_in_a_feed_of_many_files(spark):
    steps = entrypoints.nightly_refresh(spark, stored_tables(spark, 3)).collect()
    assert all(r["status"] == "ok" for r in steps)
    stages = store.read_replaced(spark, "pipeline_stages", steps[0]["output"])
    assert sorted((r["id"], r["outcome"]) for r in stages.collect()) == [(1, "advanced"), (2, "advanced")]


def test_daily_counts_read_a_feed_of_many_files(spark):
    folder = stored_tables(spark, 3)
    changes = entrypoints.stage_changes_by_day(spark, folder).collect()
    assert [tuple(r) for r in changes] == [(dt.date(2025, 11, 2), "applied", 3, 0)]
    checks = entrypoints.feed_quality_by_day(spark, folder).collect()
    assert [tuple(r) for r in checks] == [(dt.date(2025, 11, 2), "unknown_application", 1)]
