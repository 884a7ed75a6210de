"""Each rule both ways, and the scorecard's verdicts."""

from decimal import Decimal

from pyspark.sql import functions as F

from builders import tables, ts
from hirescope.plans import quality


def count(t, name):
    return quality.rule_violations(t, name).count()


def test_verdict_three_states(spark):
    df = spark.createDataFrame([(0, 20), (19, 20), (20, 20), (1, None)], "v long, tol long")
    got = [r[0] for r in df.select(quality.verdict(F.col("v"), F.col("tol"))).collect()]
    assert got == ["pass", "tolerated", "fail", "fail"]


def test_salary_band_edges(spark):
    reqs = [{"salary_range_min": Decimal("100000.00"), "salary_range_max": Decimal("120000.00")}]
    apps = [{}, {}, {}]
    offers = [{"application_id": i + 1, "base_salary": Decimal(v)} for i, v in enumerate(["90000.00", "132000.00", "89999.99"])]
    t = tables(spark, reqs=reqs, apps=apps, offers=offers)
    rows = quality.rule_violations(t, "dq_offer_salary_within_requisition_band").collect()
    assert [r["base_salary"] for r in rows] == [Decimal("89999.99")]


def test_counter_offer_sent_at_response_time_violates(spark):
    offers = [
        {"application_id": 1, "offer_responded_at": ts(2024, 2, 1), "base_salary": Decimal("1.00")},
        {"application_id": 1, "offer_version": 2, "offer_sent_at": ts(2024, 2, 1), "base_salary": Decimal("1.00")},
    ]
    t = tables(spark, apps=[{}], offers=offers)
    assert count(t, "dq_v2_offer_sent_after_v1_responded") == 1


def test_offer_versions(spark):
    versions = {1: (1, 2), 2: (1, 3), 3: (2,), 4: (1, 1)}
    offers = [{"application_id": a, "offer_version": v, "base_salary": Decimal("1.00")} for a, vs in versions.items() for v in vs]
    t = tables(spark, offers=offers)
    got = sorted(r[0] for r in quality.rule_violations(t, "dq_offer_versions_sequential_per_application").collect())
    assert got == [2, 3, 4]


def test_email_format(spark):
    t = tables(spark, cands=[{"email": "@."}, {"email": "a.b@c"}, {"email": "x@y.z"}])
    assert [r["email"] for r in quality.rule_violations(t, "dq_candidate_email_format").collect()] == ["a.b@c"]


def test_duplicate_emails_exact_and_normalized(spark):
    emails = ["jose@x.io", "JOSÉ@x.io", " jose@x.io", "a.b@x.io", "ab@x.io", "a.b2@x.io"]
    t = tables(spark, cands=[{"email": e} for e in emails])
    exact = {(r["email"], r["candidates"]) for r in quality.rule_violations(t, "dq_no_duplicate_candidate_emails_exact").collect()}
    assert exact == {("JOSÉ@x.io", 2)}
    norm = {(r[0], r[1]) for r in quality.rule_violations(t, "dq_no_duplicate_candidate_emails_normalized").collect()}
    assert norm == {("ab@x.io", 2), ("jose@x.io", 2)}


def test_clean_rows_pass_every_rule(spark):
    t = tables(
        spark,
        reqs=[{"status": "filled", "department": "Eng", "hiring_manager_name": "Made Up",
               "opened_at": ts(2024, 1, 1), "closed_at": ts(2024, 2, 1), "seniority_level": "mid",
               "salary_range_min": Decimal("60000.00"), "salary_range_max": Decimal("80000.00")}],
        cands=[{"email": "clean@example.test"}],
        apps=[{"status": "hired", "applied_at": ts(2024, 1, 2)}],
        stages=[
            {"stage_name": "applied", "stage_order": 1, "entered_at": ts(2024, 1, 2), "exited_at": ts(2024, 1, 3), "outcome": "advanced"},
            {"stage_name": "offer", "stage_order": 2, "entered_at": ts(2024, 1, 3), "exited_at": ts(2024, 1, 4), "outcome": "advanced"},
            {"stage_name": "hired", "stage_order": 3, "entered_at": ts(2024, 1, 4), "outcome": "hired"},
        ],
        offers=[{"status": "accepted", "base_salary": Decimal("70000.00"), "offer_sent_at": ts(2024, 1, 3, 12),
                 "offer_responded_at": ts(2024, 1, 4)}],
    )
    card = {r["rule"]: (r["violations"], r["verdict"]) for r in quality.scorecard(t).collect()}
    assert len(card) == 39
    assert all(v == (0, "pass") for v in card.values()), {k: v for k, v in card.items() if v != (0, "pass")}


def test_planted_faults_are_caught(spark):
    t = tables(
        spark,
        reqs=[{"status": "open", "department": None, "opened_at": ts(2024, 1, 10), "closed_at": ts(2024, 2, 1)}],
        apps=[{"applied_at": ts(2024, 1, 5), "candidate_id": 99, "source": "employee_referral", "status": "active"}],
        stages=[{"entered_at": ts(2024, 1, 1), "outcome": "rejected", "exited_at": ts(2023, 12, 31)}],
    )
    card = {r["rule"]: r["violations"] for r in quality.scorecard(t).collect()}
    for rule in ("dq_open_requisitions_have_department", "dq_open_requisitions_have_hiring_manager",
                 "dq_open_requisitions_have_no_closed_at", "dq_no_orphan_applications_to_candidates",
                 "dq_referral_applications_have_referrer_name", "dq_application_after_requisition_opened",
                 "dq_stage_after_application", "dq_stage_exited_after_entered",
                 "dq_active_applications_have_no_terminal_outcome"):
        assert card[rule] == 1, rule


def test_scorecard_counts_equal_each_rules_rows(spark, sf_dir):
    from hirescope.schema import open_tables

    t = open_tables(spark, sf_dir)
    card = {r["rule"]: r["violations"] for r in quality.scorecard(t).collect()}
    assert len(card) == 39
    for rule in quality.RULES:
        assert card[rule.name] == rule.violations(t).count(), rule.name


def test_all_violations_agree_with_scorecard(spark, sf_dir):
    from hirescope.schema import open_tables

    t = open_tables(spark, sf_dir)
    per_rule = {r["rule"]: r["count"] for r in quality.all_violations(t).groupBy("rule").count().collect()}
    card = {r["rule"]: r["violations"] for r in quality.scorecard(t).collect()}
    assert {k: v for k, v in card.items() if v} == per_rule
