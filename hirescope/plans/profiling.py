"""Profiling, reconciliation and drill-down queries over the five tables.

Distributions here keep the NULL group unless stated.  Drill-downs take an
optional entity key and default to the smallest qualifying key, so they are
deterministic.  Counts that repeat a quality rule reuse that rule's code.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.expressions import band, cents, ordinal, pct, round_div, text_key
from hirescope.operators.core import distribution, latest_rows, matched, null_profile, one_row, top_k, weighted_version_pairs
from hirescope.operators.sampling import sample_exact
from hirescope.plans import quality
from hirescope.plans.offers import _money_mean
from hirescope.schema import OFFER_STATUS, SOURCE, STAGE, TABLE_NAMES, Tables

CANDIDATE_EXPERIENCE_BANDS = ("0-2 yrs", "2-5 yrs", "5-10 yrs", "10-15 yrs", "15+ yrs")


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def _share(df: DataFrame, dims: list, count_name: str = "count") -> DataFrame:
    return distribution(df, dims, count_name=count_name)


# Requisitions ----------------------------------------------------------------

def req_count(t: Tables) -> DataFrame:
    return _count(t.reqs, "total_reqs")


def req_departments(t: Tables) -> DataFrame:
    """Requisitions per department under the text comparison; NULL is its own group."""
    out = t.reqs.groupBy(text_key("department").alias("_k")).agg(
        F.min("department").alias("department"), F.count(F.lit(1)).alias("count"))
    return out.select("department", "count").orderBy(F.desc("count"), "department")


def req_statuses(t: Tables) -> DataFrame:
    return t.reqs.groupBy("status").agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), "status")


def req_missing_fields(t: Tables) -> DataFrame:
    """Requisitions lacking a department or hiring manager; NULL counts on an empty table."""
    total = F.count(F.lit(1))
    return t.reqs.agg(
        total.alias("total"),
        F.sum(F.col("department").isNull().cast("long")).alias("missing_dept"),
        F.sum(F.col("hiring_manager_name").isNull().cast("long")).alias("missing_hm"),
    )


def req_sample(t: Tables, n: int = 5, seed: int = 0) -> DataFrame:
    """A reproducible random sample of requisitions."""
    return sample_exact(t.reqs, "id", n, seed).select(
        "req_code", "title", "department", "location", "status", "salary_range_min", "salary_range_max")


# Candidates ------------------------------------------------------------------

def candidate_count(t: Tables) -> DataFrame:
    return _count(t.cands, "total_candidates")


def candidate_countries(t: Tables) -> DataFrame:
    """Candidates per country under the text comparison, with share of all candidates."""
    out = t.cands.groupBy(text_key("location_country").alias("_k")).agg(
        F.min("location_country").alias("location_country"), F.count(F.lit(1)).alias("count"))
    out = out.withColumn("_total", F.sum("count").over(Window.partitionBy()))
    return out.select("location_country", "count", pct("count", "_total").alias("pct")).orderBy(
        F.desc("count"), "location_country")


def candidate_education(t: Tables) -> DataFrame:
    out = _share(t.cands, ["highest_education_level"])
    return out.select("highest_education_level", "count", pct("count", "_total").alias("pct")).orderBy(
        F.desc("count"), "highest_education_level")


def candidate_experience(t: Tables) -> DataFrame:
    """Candidates per experience band; missing experience falls in the top band."""
    bands = band("years_of_experience", (2, 5, 10, 15), CANDIDATE_EXPERIENCE_BANDS, null_label="15+ yrs")
    out = t.cands.groupBy(bands.alias("exp_band")).agg(F.count(F.lit(1)).alias("count"))
    return out.orderBy(ordinal("exp_band", CANDIDATE_EXPERIENCE_BANDS))


def candidate_profile_coverage(t: Tables) -> DataFrame:
    out = t.cands.agg(
        F.count(F.lit(1)).alias("total"),
        F.sum(F.col("linkedin_url").isNotNull().cast("long")).alias("has_linkedin"),
    )
    return out.select("total", "has_linkedin", pct("has_linkedin", "total").alias("pct_with_linkedin"))


def _name_company_groups(t: Tables) -> DataFrame:
    return t.cands.groupBy(
        text_key("first_name").alias("_kf"), text_key("last_name").alias("_kl"), text_key("current_company").alias("_kc")
    ).agg(
        F.min("first_name").alias("first_name"), F.min("last_name").alias("last_name"),
        F.min("current_company").alias("current_company"), F.count(F.lit(1)).alias("appearances"),
    ).where(F.col("appearances") > 1)


def candidate_duplicate_groups(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` largest groups of records sharing name and current company."""
    return (
        top_k(_name_company_groups(t), [F.desc("appearances"), F.asc_nulls_first("first_name"),
                                        F.asc_nulls_first("last_name"), F.asc_nulls_first("current_company")], k)
        .select("first_name", "last_name", "current_company", "appearances")
    )


def candidate_duplicate_members(t: Tables, key: tuple[str, str, str] | None = None) -> DataFrame:
    """Records of one name-and-company group; by default the smallest group key with a company."""
    if key is None:
        groups = _name_company_groups(t).where(F.col("current_company").isNotNull())
        chosen = groups.orderBy("first_name", "last_name", "current_company").limit(1).select("_kf", "_kl", "_kc")
    else:
        chosen = t.spark.createDataFrame([key], "f string, l string, c string").select(
            text_key("f").alias("_kf"), text_key("l").alias("_kl"), text_key("c").alias("_kc"))
    cands = t.cands.withColumn("_kf", text_key("first_name")).withColumn("_kl", text_key("last_name")).withColumn(
        "_kc", text_key("current_company"))
    return matched(cands, one_row(chosen), ["_kf", "_kl", "_kc"]).select(
        "id", "first_name", "last_name", "email", "phone", "current_company").orderBy("id")


# Applications ----------------------------------------------------------------

def application_count(t: Tables) -> DataFrame:
    return _count(t.apps, "total_applications")


def applications_per_candidate(t: Tables) -> DataFrame:
    """Histogram of applications per applying candidate."""
    per_cand = t.apps.groupBy("candidate_id").agg(F.count(F.lit(1)).alias("app_count"))
    out = per_cand.groupBy("app_count").agg(F.count(F.lit(1)).alias("num_candidates"))
    out = out.withColumn("_total", F.sum("num_candidates").over(Window.partitionBy()))
    return out.select("app_count", "num_candidates", pct("num_candidates", "_total").alias("pct")).orderBy("app_count")


def application_sources(t: Tables) -> DataFrame:
    out = _share(t.apps, ["source"])
    return out.select("source", "count", pct("count", "_total").alias("pct")).orderBy(F.desc("count"), "source")


def application_statuses(t: Tables) -> DataFrame:
    out = _share(t.apps, ["status"])
    return out.select("status", "count", pct("count", "_total").alias("pct")).orderBy(F.desc("count"), "status")


def referrer_coverage(t: Tables) -> DataFrame:
    out = null_profile(t.apps, ["referral_employee_name"], ["source"]).select(
        "source", F.col("with_referral_employee_name").alias("with_referral"),
        F.col("without_referral_employee_name").alias("without_referral"))
    return out.orderBy(ordinal("source", SOURCE))


def early_applications(t: Tables, as_of: dt.datetime = quality.DEFAULT_AS_OF) -> DataFrame:
    """Count of applications dated before their requisition opened."""
    return _count(quality.rule_violations(t, "dq_application_after_requisition_opened", as_of), "bad_dates")


def headcount_reconciliation(t: Tables) -> DataFrame:
    """Approved headcount of filled requisitions beside all hired applications."""
    allowed = t.reqs.where(F.col("status") == "filled").agg(F.sum("headcount").cast("long").alias("max_allowed_hires"))
    hires = t.apps.agg(F.count_if(F.col("status") == "hired").alias("actual_hires"))
    return allowed.select("max_allowed_hires", hires.scalar().alias("actual_hires"))


def repeat_applicant_history(t: Tables, candidate_id: int | None = None, min_applications: int = 3) -> DataFrame:
    """Every application of one repeat applicant with role details; by default the smallest such candidate."""
    if candidate_id is None:
        chosen = (
            t.apps.groupBy("candidate_id").agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= min_applications).agg(F.min("candidate_id").alias("candidate_id"))
        )
    else:
        chosen = None
    target = chosen.scalar() if chosen is not None else F.lit(candidate_id).cast("long")
    apps = t.apps.where(F.col("candidate_id") == target)
    cands = t.cands.select(F.col("id").alias("candidate_id"), "first_name", "last_name", "email")
    reqs = t.reqs.select(F.col("id").alias("requisition_id"), "req_code", "title", "department")
    return apps.join(cands, "candidate_id").join(reqs, "requisition_id").orderBy("applied_at", "id").select(
        "first_name", "last_name", "email", "req_code", "title", "department", "source", "status", "applied_at")


# Pipeline stages -------------------------------------------------------------

def stage_count(t: Tables) -> DataFrame:
    return _count(t.stages, "total_stages")


def stage_reach(t: Tables) -> DataFrame:
    out = t.stages.groupBy("stage_name").agg(F.count(F.lit(1)).alias("reached"))
    return out.orderBy(ordinal("stage_name", STAGE), "stage_name")


def stages_per_application(t: Tables) -> DataFrame:
    """Average stage rows per application by application status; stages pre-aggregated per application."""
    per_app = t.stages.groupBy(F.col("application_id").alias("id")).agg(F.count(F.lit(1)).alias("_stages"))
    joined = t.apps.select("id", "status").join(per_app, "id", "left")
    out = joined.groupBy("status").agg(
        F.count_distinct("id").alias("applications"),
        F.coalesce(F.sum("_stages"), F.lit(0)).cast("long").alias("total_stages"),
    )
    return out.select("status", "applications", "total_stages",
                      round_div("total_stages", "applications", 2).alias("avg_stages_per_app")).orderBy(
        F.desc("avg_stages_per_app"), "status")


def hired_stage_coverage(t: Tables) -> DataFrame:
    hired = t.apps.where(F.col("status") == "hired").select("id").distinct()
    reached = matched(hired, t.stages.where(F.col("stage_name") == "hired").select(F.col("application_id").alias("id")), "id")
    return _count(hired, "hired_apps").select("hired_apps", _count(reached, "n").scalar().alias("reached_hired_stage"))


def latest_stage_state(t: Tables) -> DataFrame:
    """Per application status: final stage rows (all rows at the largest position) and those still open."""
    final = latest_rows(t.stages.select("application_id", "stage_order", "exited_at"), "application_id", "stage_order")
    joined = final.join(t.apps.select(F.col("id").alias("application_id"), "status"), "application_id")
    return joined.groupBy("status").agg(
        F.count(F.lit(1)).alias("total_final_stages"),
        F.count_if(F.col("exited_at").isNull()).alias("final_stages_null_exit"),
    ).orderBy("status")


def interview_rating_coverage(t: Tables) -> DataFrame:
    out = null_profile(t.stages, ["scorecard_rating"], ["stage_name"]).select(
        "stage_name", F.col("with_scorecard_rating").alias("with_scorecard"),
        F.col("without_scorecard_rating").alias("without_scorecard"))
    return out.orderBy(ordinal("stage_name", STAGE), "stage_name")


def backdated_stages(t: Tables, as_of: dt.datetime = quality.DEFAULT_AS_OF) -> DataFrame:
    return _count(quality.rule_violations(t, "dq_stage_after_application", as_of), "bad_dates_detected")


def stage_order_mismatch(t: Tables, as_of: dt.datetime = quality.DEFAULT_AS_OF) -> DataFrame:
    return _count(quality.rule_violations(t, "dq_stage_chronological_within_application", as_of),
                  "apps_with_order_mismatch")


def application_journey(t: Tables, application_id: int | None = None) -> DataFrame:
    """Stage history of one hired application; by default the smallest hired application with stages."""
    if application_id is None:
        hired = t.apps.where(F.col("status") == "hired").select(F.col("id").alias("application_id"))
        chosen = matched(hired, t.stages.select("application_id"), "application_id").agg(
            F.min("application_id").alias("application_id"))
    else:
        chosen = None
    target = chosen.scalar() if chosen is not None else F.lit(application_id).cast("long")
    return t.stages.where(F.col("application_id") == target).orderBy("stage_order", "entered_at", "id").select(
        "stage_order", "stage_name", "entered_at", "exited_at", "outcome", "scorecard_rating")


# Offers ----------------------------------------------------------------------

def offer_count(t: Tables) -> DataFrame:
    return _count(t.offers, "total_offers")


def offer_status_by_version(t: Tables) -> DataFrame:
    out = t.offers.groupBy("status", "offer_version").agg(F.count(F.lit(1)).alias("count"))
    return out.orderBy("offer_version", ordinal("status", OFFER_STATUS))


def hired_offer_coverage(t: Tables) -> DataFrame:
    hired = t.apps.where(F.col("status") == "hired").select("id").distinct()
    v1 = t.offers.where((F.col("offer_version") == 1) & (F.col("status") == "accepted")).select(
        F.col("application_id").alias("id"))
    with_v1 = _count(matched(hired, v1, "id"), "n").scalar()
    return _count(hired, "hired_apps").select("hired_apps", with_v1.alias("with_v1_accepted"))


def salary_by_seniority(t: Tables) -> DataFrame:
    """First-offer base salary statistics per requisition seniority, any status."""
    v1 = t.offers.where(F.col("offer_version") == 1).select("application_id", "base_salary")
    apps = t.apps.select(F.col("id").alias("application_id"), "requisition_id")
    reqs = t.reqs.select(F.col("id").alias("requisition_id"), "seniority_level")
    out = v1.join(apps, "application_id").join(reqs, "requisition_id").groupBy("seniority_level").agg(
        F.count(F.lit(1)).alias("num_offers"), F.sum("base_salary").alias("_sum"),
        F.min("base_salary").alias("min_salary"), F.max("base_salary").alias("max_salary"))
    return out.select("seniority_level", "num_offers", _money_mean("_sum", "num_offers").alias("avg_salary"),
                      "min_salary", "max_salary").orderBy("avg_salary", "seniority_level")


def decline_reason_counts(t: Tables) -> DataFrame:
    out = t.offers.where(F.col("decline_reason").isNotNull()).groupBy("decline_reason").agg(
        F.count(F.lit(1)).alias("count"))
    return out.orderBy(F.desc("count"), "decline_reason")


def counter_offer_by_status(t: Tables) -> DataFrame:
    """Every first/second offer pair by the second offer's status, with the raise it carried.

    Identical rows are paired once with a weight, so copies never multiply the pairs.
    """
    pairs = weighted_version_pairs(t.offers, "application_id", "offer_version", ["base_salary"],
                                   ["status", "base_salary"])
    w = F.col("_w")
    raise_cents = cents("v2_base_salary") - cents("v1_base_salary")
    ratio = F.try_divide((F.col("v2_base_salary") - F.col("v1_base_salary")) * F.lit(100),
                         F.col("v1_base_salary"))
    out = pairs.groupBy(F.col("v2_status")).agg(
        F.sum(w).cast("long").alias("count"), F.sum(raise_cents * w).alias("_raise"),
        F.sum(ratio * w).alias("_ratio_sum"), F.sum(F.when(ratio.isNotNull(), w)).alias("_ratio_n"))
    return out.select(
        "v2_status", "count",
        round_div("_raise", F.col("count") * 100, 0).alias("avg_salary_increase"),
        F.round(F.try_divide(F.col("_ratio_sum"), F.col("_ratio_n")), 1).cast("double").alias("avg_pct_increase"),
    ).orderBy("v2_status")


def orphan_offer_count(t: Tables, as_of: dt.datetime = quality.DEFAULT_AS_OF) -> DataFrame:
    return _count(quality.rule_violations(t, "dq_offers_have_offer_stage", as_of), "orphan_offers")


def offer_sync_issues(t: Tables, as_of: dt.datetime = quality.DEFAULT_AS_OF) -> DataFrame:
    return _count(quality.rule_violations(t, "dq_v2_accepted_matches_application_status", as_of), "sync_issues")


def negotiation_history(t: Tables, application_id: int | None = None) -> DataFrame:
    """All offer versions of one application whose counter-offer was accepted, with candidate and role."""
    if application_id is None:
        chosen = t.offers.where((F.col("offer_version") == 2) & (F.col("status") == "accepted")).agg(
            F.min("application_id").alias("application_id"))
    else:
        chosen = None
    target = chosen.scalar() if chosen is not None else F.lit(application_id).cast("long")
    offers = t.offers.where(F.col("application_id") == target)
    apps = t.apps.select(F.col("id").alias("application_id"), "candidate_id", "requisition_id")
    cands = t.cands.select(F.col("id").alias("candidate_id"), "first_name", "last_name")
    reqs = t.reqs.select(F.col("id").alias("requisition_id"), "title", "department")
    return offers.join(apps, "application_id").join(cands, "candidate_id").join(reqs, "requisition_id").orderBy(
        "offer_version", "offer_sent_at", "id").select(
        "first_name", "last_name", "title", "department", "offer_version", "status", "base_salary", "decline_reason",
        "offer_sent_at", "offer_responded_at")


def table_row_counts(t: Tables) -> DataFrame:
    """Row count of each of the five tables, repeated rows included."""
    frames = t.by_name()
    parts = [_count(frames[n], "rows_left").select(F.lit(n).alias("tbl"), "rows_left") for n in TABLE_NAMES]
    return reduce(DataFrame.unionByName, parts)
