"""Source-effectiveness reports: conversion, hire rate by department, time to hire, progression, referrers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.expressions import pct, round_div, text_key, whole_days
from hirescope.operators.core import rank_quantiles, top_k
from hirescope.plans.common import MILESTONES, apps_with_roles, milestone_reach
from hirescope.schema import Tables


def source_conversion(t: Tables) -> DataFrame:
    """Per source: applications and hires over applications left-joined to offers of every version,
    distinct offers and accepted offers.

    An application with k offers counts k times, as the left join makes it.
    Distinct offer counts come from a first grouping by (source, offer id),
    which avoids one expand per distinct aggregate.
    """
    offers = t.offers.select(F.col("application_id").alias("id"), F.col("id").alias("_offer_id"),
                             F.col("status").alias("_offer_status"))
    joined = t.apps.select("id", "source", "status").join(offers, "id", "left")
    per_offer = joined.groupBy("source", "_offer_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("status") == "hired").alias("_hires"),
        F.max(F.col("_offer_status") == "accepted").alias("_accepted"),
    )
    out = per_offer.groupBy("source").agg(
        F.sum("_rows").alias("total_applications"),
        F.sum("_hires").alias("total_hires"),
        F.count("_offer_id").alias("total_offers"),
        F.count_if(F.col("_offer_id").isNotNull() & F.col("_accepted")).alias("accepted_offers"),
    )
    return out.select(
        "source", "total_applications", "total_hires",
        pct("total_hires", "total_applications").alias("hire_rate_pct"),
        "total_offers", "accepted_offers",
        pct("accepted_offers", "total_offers").alias("offer_acceptance_rate_pct"),
    ).orderBy(F.desc("hire_rate_pct"), "source")


def source_by_department(t: Tables, min_applications: int = 20) -> DataFrame:
    """Hire rate of each source within each department, for cells with enough applications."""
    rows = apps_with_roles(t).where(F.col("department").isNotNull())
    out = rows.groupBy(text_key("department").alias("_k"), "source").agg(
        F.min("department").alias("department"),
        F.count(F.lit(1)).alias("total_applications"),
        F.count_if(F.col("status") == "hired").alias("total_hires"),
    ).where(F.col("total_applications") >= min_applications)
    return out.select(
        "department", "source", "total_applications", "total_hires",
        pct("total_hires", "total_applications").alias("hire_rate_pct"),
    ).orderBy("department", F.desc("hire_rate_pct"), "source")


def source_time_to_hire(t: Tables) -> DataFrame:
    """Days from opening to the hire's application per source, whatever the requisition's status."""
    hires = apps_with_roles(t, t.apps.where(F.col("status") == "hired")).where(F.col("opened_at").isNotNull())
    q = rank_quantiles(hires.withColumn("days", whole_days("opened_at", "applied_at")), "days", ["source"])
    return q.select(
        "source",
        F.col("n").alias("total_hires"),
        F.col("p25").cast("long").alias("p25_days"),
        F.col("median").cast("long").alias("median_days"),
        F.col("p75").cast("long").alias("p75_days"),
        round_div("sum_value", "n", 1).alias("avg_days"),
    ).orderBy("median_days", "source")


def progression_shares(reach: DataFrame, group_col: str) -> DataFrame:
    """Milestone and hire shares of weighted applications from ``milestone_reach`` output."""
    total = F.col("total_applications")
    return reach.select(
        group_col,
        total,
        *[pct(f"_reach_{m}", total).alias(f"pct_reach_{m}") for m in MILESTONES],
        pct("_hired_w", total).alias("pct_hired"),
    )


def source_progression(t: Tables) -> DataFrame:
    """Per source: shares reaching screen, panel and offer stages, and share hired (join fan-out weighted)."""
    reach = milestone_reach(t.apps.select("id", "source", "status"), t.stages, ["source"])
    return progression_shares(reach, "source").orderBy(F.desc("pct_hired"), "source")


def top_referrers(t: Tables, min_referrals: int = 3, k: int = 20) -> DataFrame:
    """The employees whose referrals produced the most hires."""
    refs = t.apps.where(
        (F.col("source") == "employee_referral") & F.col("referral_employee_name").isNotNull()
    )
    out = refs.groupBy(text_key("referral_employee_name").alias("_k")).agg(
        F.min("referral_employee_name").alias("referrer"),
        F.count(F.lit(1)).alias("total_referrals"),
        F.count_if(F.col("status") == "hired").alias("hires"),
    ).where(F.col("total_referrals") >= min_referrals)
    return (
        top_k(out, [F.desc("hires"), F.desc("total_referrals"), F.col("referrer")], k)
        .select("referrer", "total_referrals", "hires", pct("hires", "total_referrals").alias("hire_rate_pct"))
    )
