"""Offer and compensation reports.

Money is never converted between currencies.  Means of money are exact:
the sum in cents divided by the count, rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.expressions import cents, ordinal, pct, round_div, round_div_int, text_key, whole_days
from hirescope.operators.core import outcome_rates, rank_quantiles, weighted_version_pairs
from hirescope.plans.common import first_offers, offers_with_apps
from hirescope.schema import OFFER_STATUS, SENIORITY, Tables


# Salaries are a continuous measure: their quartiles take a coarse pass over this many buckets per group.
SALARY_BUCKETS = 4096


def _money_mean(sum_col: str, n_col: str) -> Column:
    """Exact mean of decimal(·,2) money rounded to whole units, as a double."""
    return round_div(cents(sum_col), F.col(n_col) * F.lit(100), 0)


def offer_outcomes(t: Tables) -> DataFrame:
    """One row over first offers: counts per outcome and acceptance and decline rates."""
    s = F.col("status")
    out = first_offers(t).agg(
        F.count(F.lit(1)).alias("total_v1_offers"),
        F.count_if(s == "accepted").alias("accepted"),
        F.count_if(s == "declined").alias("declined"),
        F.count_if(s == "expired").alias("expired"),
        F.count_if(s == "rescinded").alias("rescinded"),
        F.count_if(s == "sent").alias("pending"),
    )
    return out.select(
        "*",
        pct("accepted", "total_v1_offers").alias("acceptance_rate_pct"),
        pct("declined", "total_v1_offers").alias("decline_rate_pct"),
    )


def offer_decline_reasons(t: Tables) -> DataFrame:
    """Declines of every version per reason; a missing reason shows as 'not_specified'."""
    declined = t.offers.where(F.col("status") == "declined").select(
        F.coalesce(F.col("decline_reason"), F.lit("not_specified")).alias("decline_reason")
    )
    counts = declined.groupBy("decline_reason").agg(F.count(F.lit(1)).alias("decline_count"))
    counts = counts.withColumn("_total", F.sum("decline_count").over(Window.partitionBy()))
    return counts.select(
        "decline_reason", "decline_count", pct("decline_count", "_total").alias("pct_of_all_declines")
    ).orderBy(F.desc("decline_count"), "decline_reason")


def acceptance_by(rows: DataFrame, group_col: str, key: Column, min_offers: int) -> DataFrame:
    """First-offer acceptance per group with at least ``min_offers`` offers of any status."""
    status = F.col("status")
    out = outcome_rates(rows.where(F.col(group_col).isNotNull()), [key.alias("_k")],
                        {"accepted": status == "accepted", "declined": status == "declined"},
                        labels={group_col: group_col}, total="total_offers", min_total=min_offers)
    return out.select(
        group_col, "total_offers", "accepted", "declined",
        pct("accepted", "total_offers").alias("acceptance_rate_pct"),
    ).orderBy(F.desc("acceptance_rate_pct"), group_col)


def first_offers_with_roles(t: Tables) -> DataFrame:
    v1 = offers_with_apps(t, first_offers(t).select("id", "application_id", "status", "base_salary",
                                                    "signing_bonus", "equity_value"))
    reqs = t.reqs.select(F.col("id").alias("requisition_id"), "department", "seniority_level", "location",
                         "recruiter_name")
    return v1.join(reqs, "requisition_id")


def offer_acceptance_by_department(t: Tables, min_offers: int = 10) -> DataFrame:
    """First-offer acceptance rate per department."""
    return acceptance_by(first_offers_with_roles(t), "department", text_key("department"), min_offers)


def comp_by_seniority(t: Tables) -> DataFrame:
    """Accepted first-offer base salary quartiles and mean total compensation per seniority level."""
    rows = first_offers_with_roles(t).where((F.col("status") == "accepted") & F.col("seniority_level").isNotNull())
    total_comp = (
        F.col("base_salary") + F.coalesce(F.col("signing_bonus"), F.lit(0)) + F.coalesce(F.col("equity_value"), F.lit(0))
    )
    q = rank_quantiles(rows, "base_salary", ["seniority_level"], sums={"_total_comp": total_comp},
                       buckets=SALARY_BUCKETS)
    return q.select(
        ordinal("seniority_level", SENIORITY).alias("seniority_order"),
        "seniority_level",
        F.col("n").alias("accepted_offers"),
        _money_mean("sum_value", "n").alias("avg_base_salary"),
        F.col("p25").alias("p25_base_salary"),
        F.col("median").alias("median_base_salary"),
        F.col("p75").alias("p75_base_salary"),
        _money_mean("_total_comp", "n").alias("avg_total_comp"),
    ).orderBy("seniority_order")


def counter_offer_success(t: Tables) -> DataFrame:
    """One row: how second offers after a compensation decline turned out and the raise they carried.

    Every (declined-for-compensation first offer, second offer) pair of an
    application counts; identical rows are paired once with a weight.
    """
    firsts = t.offers.where(
        (F.col("offer_version") == 2)
        | ((F.col("offer_version") == 1) & (F.col("status") == "declined") & (F.col("decline_reason") == "compensation"))
    )
    pairs = weighted_version_pairs(firsts, "application_id", "offer_version", ["base_salary"], ["status", "base_salary"])
    w = F.col("_w")
    raise_cents = cents("v2_base_salary") - cents("v1_base_salary")
    pct_tenths = round_div_int(raise_cents * F.lit(100), cents("v1_base_salary"), 1)
    out = pairs.agg(
        F.coalesce(F.sum(w), F.lit(0)).cast("long").alias("total_counter_offers"),
        F.coalesce(F.sum(F.when(F.col("v2_status") == "accepted", w)), F.lit(0)).cast("long").alias("v2_accepted"),
        F.coalesce(F.sum(F.when(F.col("v2_status") == "declined", w)), F.lit(0)).cast("long").alias("v2_declined"),
        F.coalesce(F.sum(F.when(F.col("v2_status") == "expired", w)), F.lit(0)).cast("long").alias("v2_expired"),
        F.sum(raise_cents * w).alias("_raise_cents"),
        F.sum(pct_tenths * w).alias("_pct_tenths"),
        F.sum(F.when(pct_tenths.isNotNull(), w)).alias("_pct_n"),
    )
    return out.select(
        "total_counter_offers", "v2_accepted", "v2_declined", "v2_expired",
        pct("v2_accepted", "total_counter_offers").alias("counter_offer_acceptance_rate_pct"),
        round_div("_raise_cents", F.col("total_counter_offers") * 100, 0).alias("avg_salary_increase_dollars"),
        round_div("_pct_tenths", F.col("_pct_n") * 10, 1).alias("avg_salary_increase_pct"),
    )


def comp_by_location(t: Tables, min_offers: int = 10) -> DataFrame:
    """Accepted first-offer base salary by requisition location."""
    rows = first_offers_with_roles(t).where((F.col("status") == "accepted") & F.col("location").isNotNull())
    q = rank_quantiles(rows.withColumn("_k", text_key("location")), "base_salary", ["_k"],
                       labels={"location": "location"}, buckets=SALARY_BUCKETS).where(F.col("n") >= min_offers)
    return q.select(
        "location",
        F.col("n").alias("accepted_offers"),
        _money_mean("sum_value", "n").alias("avg_base_salary"),
        F.col("p25").alias("p25_base_salary"),
        F.col("median").alias("median_base_salary"),
        F.col("p75").alias("p75_base_salary"),
    ).orderBy(F.desc("median_base_salary"), "location")



def offer_response_days(t: Tables) -> DataFrame:
    """Whole days from sending a first offer to the candidate's response, per outcome.

    Offers with both times set and a response not before sending; count, exact
    mean (1 decimal) and floor-rank quartiles, outcomes in status order.
    """
    rows = first_offers(t).where(
        F.col("offer_sent_at").isNotNull() & F.col("offer_responded_at").isNotNull()
        & (F.col("offer_responded_at") >= F.col("offer_sent_at"))
    ).withColumn("days", whole_days("offer_sent_at", "offer_responded_at"))
    q = rank_quantiles(rows, "days", ["status"])
    return q.select(
        "status",
        F.col("n").alias("responded_offers"),
        round_div("sum_value", "n", 1).alias("avg_days"),
        F.col("p25").cast("long").alias("p25_days"),
        F.col("median").cast("long").alias("median_days"),
        F.col("p75").cast("long").alias("p75_days"),
    ).orderBy(ordinal("status", OFFER_STATUS))


def time_to_first_offer(t: Tables) -> DataFrame:
    """Whole days from application to its first offer being sent, per department.

    First-version offers with a send time, joined to their application and
    requisition; departments compare under the text comparison and show their
    smallest member.  Count, exact mean (1 decimal) and floor-rank quartiles.
    """
    v1 = first_offers(t).where(F.col("offer_sent_at").isNotNull()).select("application_id", "offer_sent_at")
    apps = t.apps.select(F.col("id").alias("application_id"), "requisition_id", "applied_at")
    reqs = t.reqs.where(F.col("department").isNotNull()).select(
        F.col("id").alias("requisition_id"), "department", text_key("department").alias("_k"))
    rows = v1.join(apps, "application_id").join(reqs, "requisition_id").withColumn(
        "days", whole_days("applied_at", "offer_sent_at"))
    q = rank_quantiles(rows, "days", ["_k"], labels={"department": "department"})
    return q.select(
        "department",
        F.col("n").alias("offers_sent"),
        round_div("sum_value", "n", 1).alias("avg_days"),
        F.col("p25").cast("long").alias("p25_days"),
        F.col("median").cast("long").alias("median_days"),
        F.col("p75").cast("long").alias("p75_days"),
    ).orderBy("median_days", "department")
