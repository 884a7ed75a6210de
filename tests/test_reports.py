"""Report semantics on small tables with known answers."""

from decimal import Decimal

from builders import tables, ts
from hirescope.plans import funnel, offers, sources, time_to_fill


def test_two_hires_on_one_requisition(spark):
    t = tables(
        spark,
        reqs=[{"status": "filled", "opened_at": ts(2024, 1, 1)}],
        apps=[{"status": "hired", "applied_at": ts(2024, 1, 5)}, {"status": "hired", "applied_at": ts(2024, 1, 11)}],
    )
    row = time_to_fill.ttf_overall(t).first()
    assert tuple(row) == (2, 7.0, None, 4, 4)


def test_ttf_overall_is_one_row_without_fills(spark):
    t = tables(spark, reqs=[{"status": "open", "opened_at": ts(2024, 1, 1)}])
    rows = time_to_fill.ttf_overall(t).collect()
    assert len(rows) == 1 and rows[0]["filled_requisitions"] == 0 and rows[0]["avg_days_to_fill"] is None


def test_hire_on_open_requisition_counts_only_in_source_time_to_hire(spark):
    t = tables(spark, reqs=[{"status": "open", "opened_at": ts(2024, 1, 1)}],
               apps=[{"status": "hired", "applied_at": ts(2024, 1, 3)}])
    assert time_to_fill.ttf_overall(t).first()["filled_requisitions"] == 0
    assert sources.source_time_to_hire(t).first()["total_hires"] == 1


def test_last_stage_and_skipped_stage(spark):
    t = tables(
        spark,
        apps=[{}],
        stages=[{"stage_name": "applied", "outcome": "advanced"}, {"stage_name": "hired", "outcome": "hired"}],
    )
    rows = {r["stage_name"]: r for r in funnel.funnel_overall(t).collect()}
    assert set(rows) == {"applied", "hired"}
    assert rows["hired"]["advance_rate_pct"] == 0.0 and rows["hired"]["drop_off_rate_pct"] == 100.0
    assert rows["hired"]["stage_order"] == 10


def test_offer_fan_out_in_source_conversion(spark):
    t = tables(
        spark,
        apps=[{"status": "hired"}, {"status": "rejected"}],
        offers=[{"application_id": 1, "status": "declined", "base_salary": Decimal("1.00")},
                {"application_id": 1, "offer_version": 2, "status": "accepted", "base_salary": Decimal("2.00")}],
    )
    row = sources.source_conversion(t).first()
    assert (row["total_applications"], row["total_hires"], row["hire_rate_pct"]) == (3, 2, 66.7)
    assert (row["total_offers"], row["accepted_offers"], row["offer_acceptance_rate_pct"]) == (2, 1, 50.0)


def test_offer_outcomes_on_no_offers(spark):
    rows = offers.offer_outcomes(tables(spark)).collect()
    assert len(rows) == 1
    assert tuple(rows[0]) == (0, 0, 0, 0, 0, 0, None, None)


def test_department_threshold_and_collation(spark):
    reqs = [{"department": "Eng"}, {"department": "eng "}, {"department": "Sales"}]
    apps = [{"requisition_id": 1}] * 5 + [{"requisition_id": 2}] * 5 + [{"requisition_id": 3}] * 9
    offers_ = [{"application_id": i, "base_salary": Decimal("100.00"), "status": "accepted"} for i in range(1, 20)]
    t = tables(spark, reqs=reqs, apps=apps, offers=offers_)
    rows = offers.offer_acceptance_by_department(t).collect()
    assert [(r["department"], r["total_offers"]) for r in rows] == [("Eng", 10)]


def test_counter_offer_rounding(spark):
    t = tables(
        spark,
        apps=[{}],
        offers=[
            {"application_id": 1, "status": "declined", "decline_reason": "compensation", "base_salary": Decimal("100000.00")},
            {"application_id": 1, "offer_version": 2, "status": "accepted", "base_salary": Decimal("110050.00")},
        ],
    )
    row = offers.counter_offer_success(t).first()
    assert row["total_counter_offers"] == 1 and row["v2_accepted"] == 1
    assert row["avg_salary_increase_dollars"] == 10050.0
    assert row["avg_salary_increase_pct"] == 10.1


def test_counter_offers_with_copied_rows_count_every_pair(spark):
    from hirescope.plans import profiling

    v1 = {"application_id": 1, "status": "declined", "decline_reason": "compensation", "base_salary": Decimal("100.00")}
    v2a = {"application_id": 1, "offer_version": 2, "status": "accepted", "base_salary": Decimal("110.00")}
    v2b = {"application_id": 1, "offer_version": 2, "status": "declined", "base_salary": Decimal("125.00")}
    t = tables(spark, apps=[{}], offers=[v1, v1, v2a, v2a, v2b])
    row = offers.counter_offer_success(t).first()
    # 2 first offers x 3 second offers = 6 pairs: 4 accepted (+10.00, 10.0 %), 2 declined (+25.00, 25.0 %).
    assert (row["total_counter_offers"], row["v2_accepted"], row["v2_declined"]) == (6, 4, 2)
    assert row["avg_salary_increase_dollars"] == 15.0 and row["avg_salary_increase_pct"] == 15.0
    by_status = {r["v2_status"]: (r["count"], r["avg_salary_increase"]) for r in profiling.counter_offer_by_status(t).collect()}
    assert by_status == {"accepted": (4, 10.0), "declined": (2, 25.0)}
