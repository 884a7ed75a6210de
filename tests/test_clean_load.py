"""Rejection passes from parents to children, and what is loaded is consistent."""

import tempfile
from decimal import Decimal

from builders import tables
from hirescope.schema import TABLE_NAMES, Tables, open_tables
from hirescope.sources import clean_load
from hirescope.sources import tables as store


def scratch():
    return tempfile.mkdtemp(prefix="hirescope-test-")


def loaded_tables(spark, folder):
    return Tables(*[store.read_table(spark, n, f"{folder}/{n}") for n in TABLE_NAMES])


def ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_rejection_passes_down_and_one_row_of_each_key_is_loaded(spark):
    # Made-up rows with deliberate faults.
    t = tables(
        spark,
        reqs=[{}, {"status": "paused"}, {"req_code": "req-2024-0001 "}],
        cands=[{"email": None, "first_name": None}, {"email": "A@example.test"}, {"email": "a@example.test"},
               {"id": 4}, {"id": 4, "email": "other@example.test"}, {"id": 6}],
        # 1 and 2 lack an accepted parent; 3 repeats the pair of 4 but is the smaller id.
        apps=[{"candidate_id": 1}, {"candidate_id": 2, "requisition_id": 2}, {"candidate_id": 2}, {"candidate_id": 2},
              {"candidate_id": 3}, {"candidate_id": 6, "status": "unknown"}, {"candidate_id": 6}],
        stages=[{"application_id": 1}, {"application_id": 3}, {"application_id": 4}, {"application_id": 7}],
        offers=[{"application_id": 6, "base_salary": Decimal(1)}, {"application_id": 7, "base_salary": Decimal(1)}],
    )
    folder = scratch()
    counts = {r["table_name"]: tuple(r)[1:] for r in clean_load.load_clean(t, folder).collect()}
    loaded = loaded_tables(spark, folder)
    assert [ids(df) for df in loaded.by_name().values()] == [[1], [2, 6], [3, 7], [2, 4], [2]]
    assert counts["candidates"] == (6, 2, 4) and counts["applications"] == (7, 2, 5)
    reasons = {r["id"]: r["reasons"] for r in spark.read.parquet(f"{folder}/quarantine/applications").collect()}
    assert reasons == {1: ["fk:candidate_id"], 2: ["fk:requisition_id"], 4: ["unique:candidate_id,requisition_id"],
                       5: ["fk:candidate_id"], 6: ["enum:status"]}


def test_only_keys_are_compared_and_rows_keep_their_own_verdict(spark, monkeypatch):
    compared, store_rows = [], clean_load.checkpointed
    monkeypatch.setattr(clean_load, "checkpointed", lambda df: compared.append(df.columns) or store_rows(df))
    # Made-up rows; id 1 comes twice, once with an unknown application.
    t = tables(spark, apps=[{}], stages=[{"id": 1}, {"id": 1, "application_id": 9}, {"id": 2, "application_id": 9},
                                         {"id": 3, "notes": "kept"}, {"id": 4, "outcome": "lost"}])
    rows = clean_load.judge(t.stages, "pipeline_stages", {"applications": t.apps}).collect()
    assert sorted((r["id"], r["application_id"], r["notes"], r["reasons"]) for r in rows) == [
        (1, 1, None, ["unique:id"]), (1, 9, None, ["unique:id", "fk:application_id"]), (2, 9, None, ["fk:application_id"]),
        (3, 1, "kept", []), (4, 1, None, ["enum:outcome"])]
    assert compared and not any("notes" in columns for columns in compared)


def test_loaded_tables_pass_validation_and_load_again_whole(spark, data_root):
    first, second = scratch(), scratch()
    counts = clean_load.load_clean(open_tables(spark, f"{data_root}/sf0.001"), first).collect()
    assert all(r["rows_offered"] == r["rows_loaded"] + r["rows_quarantined"] for r in counts)
    loaded = loaded_tables(spark, first)
    assert store.validate_load(loaded).count() == 0
    again = clean_load.load_clean(loaded, second).collect()
    assert [r["rows_loaded"] for r in again] == [r["rows_loaded"] for r in counts]
    assert all(r["rows_quarantined"] == 0 for r in again)
