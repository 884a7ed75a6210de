"""What an incremental load changes, against validating the tables before and after it in full."""

import os
from collections import Counter

import pytest

from builders import tables, ts
from hirescope.plans import incremental, quality
from hirescope.schema import Tables, open_tables

SINCE = ts(2024, 6, 1)
NEW = {"created_at": ts(2024, 6, 2)}


def changes(t, since=SINCE):
    rows = incremental.incremental_scorecard(t, since).collect()
    assert len(rows) == len(quality.RULES)
    assert all(r["severity"] == quality.RULES_BY_NAME[r["rule"]].severity for r in rows)
    return {r["rule"]: (r["new_violations"], r["resolved_violations"]) for r in rows}


def changed(t):
    return {rule: n for rule, n in changes(t).items() if n != (0, 0)}


def base(**more):
    """A consistent active application, made up for the tests."""
    rows = {
        "reqs": [{"department": "Eng", "hiring_manager_name": "Made Up", "opened_at": ts(2024, 1, 1)}], "cands": [{}],
        "apps": [{"applied_at": ts(2024, 1, 2)}], "stages": [{"entered_at": ts(2024, 1, 3)}], "offers": [],
    }
    return {k: rows[k] + more.get(k, []) for k in rows}


def test_nothing_new_changes_nothing(spark):
    assert changed(tables(spark, **base())) == {}


def test_a_late_parent_resolves_an_orphan(spark):
    orphan = {"candidate_id": 2, "applied_at": ts(2024, 1, 5)}
    assert changed(tables(spark, **base(apps=[orphan]))) == {}
    assert changed(tables(spark, **base(apps=[orphan], cands=[NEW]))) == {"dq_no_orphan_applications_to_candidates": (0, 1)}


def test_a_new_stage_resolves_and_brings_violations_of_an_old_application(spark):
    hired = {"candidate_id": 2, "status": "hired", "applied_at": ts(2024, 1, 5)}
    stage = {"application_id": 2, "stage_name": "hired", "stage_order": 2, "entered_at": ts(2024, 2, 1), **NEW}
    assert changed(tables(spark, **base(cands=[{}], apps=[hired], stages=[stage]))) == {
        "dq_hired_application_has_hired_stage": (0, 1), "dq_stage_chronological_within_application": (1, 0)}


def test_a_growing_duplicate_group_is_no_change(spark):
    twice = [{"email": "Zoe@example.test"}, {"email": "zoe@example.test"}]
    third = {"email": "ZOE@example.test", **NEW}  # also becomes the smallest spelling
    assert changed(tables(spark, **base(cands=[*twice, third]))) == {}
    assert set(changed(tables(spark, **base(cands=[twice[0], third])))) == {
        "dq_no_duplicate_candidate_emails_exact", "dq_no_duplicate_candidate_emails_normalized"}


def test_hire_for_an_old_requisition(spark):
    role = {"status": "filled", "closed_at": ts(2024, 3, 1)}
    app = {"candidate_id": 1, "requisition_id": 2, "status": "hired", **NEW}
    assert changed(tables(spark, **base(reqs=[role], apps=[app])))["dq_filled_requisitions_have_at_least_one_hire"] == (0, 1)


def test_history_is_scanned_for_touched_rows_only_and_not_for_each_rule(spark):
    t = tables(spark, **base(cands=[{}, NEW], stages=[{"stage_order": 2, "entered_at": ts(2024, 2, 1), **NEW}]))
    scans = {}

    def counted(name, df):
        scans[name] = read = spark.sparkContext.accumulator(0)

        def reading(row):
            read.add(1)
            return row

        return spark.createDataFrame(df.rdd.map(reading), df.schema)

    assert changes(Tables(*[counted(*x) for x in t.by_name().items()]))["dq_no_orphan_stages"] == (0, 0)
    # Once for the new rows and once for those of touched applications; candidates also once for each rule on equal texts.
    assert scans["pipeline_stages"].value == 2 * t.stages.count()
    assert scans["candidates"].value == 5 * t.cands.count()


def test_missing_keys_texts_and_creation_times(spark):
    """Rows without a creation time are new, and missing texts are equal to each other."""
    nameless = {"first_name": None, "phone": "1"}
    assert changed(tables(spark, **base(cands=[nameless, {**nameless, "created_at": None}]))) == {
        "dq_no_duplicate_candidates_by_name_phone": (1, 0)}
    lost = {"application_id": None, "entered_at": ts(2024, 1, 3)}
    assert changed(tables(spark, **base(stages=[lost, {**lost, **NEW}]))) == {
        "dq_no_orphan_stages": (1, 0), "dq_stage_chronological_within_application": (1, 0),
        "dq_stage_order_unique_per_application": (1, 0)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_match_full_validation(spark, data_root, folder):
    """By counts for every rule, and by keys for the rules whose keys compare exactly."""
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"{folder} tables are not present")
    t = open_tables(spark, path)
    since = incremental.DEFAULT_SINCE
    earlier = incremental._where(t, incremental.existed(since))
    before = {r["rule"]: r["violations"] for r in quality.scorecard(earlier).collect()}
    after = {r["rule"]: r["violations"] for r in quality.scorecard(t).collect()}
    got = changes(t, since)
    assert {rule: before[rule] + new - gone for rule, (new, gone) in got.items()} == after
    for rule in ("dq_offers_have_offer_stage", "dq_stage_chronological_within_application", "dq_no_duplicate_applications",
                 "dq_no_orphan_applications_to_candidates", "dq_filled_requisitions_have_at_least_one_hire",
                 "dq_no_duplicate_candidate_emails_normalized", "dq_v2_accepted_matches_application_status"):
        keys = incremental.VIOLATION_KEYS.get(rule)
        counts = []
        for tables_ in (earlier, t):
            rows = quality.rule_violations(tables_, rule)
            counts.append(Counter(map(tuple, rows.select(*(keys or rows.columns[:1])).collect())))
        assert got[rule] == ((counts[1] - counts[0]).total(), (counts[0] - counts[1]).total()), rule
