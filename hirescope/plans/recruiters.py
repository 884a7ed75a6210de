"""Recruiter workload reports.  Recruiter names compare under the source's text comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.expressions import pct, text_key
from hirescope.operators.core import top_k
from hirescope.plans.common import fill_stats, fills
from hirescope.plans.offers import acceptance_by, first_offers_with_roles
from hirescope.schema import Tables


def _with_recruiter(df: DataFrame) -> DataFrame:
    return df.where(F.col("recruiter_name").isNotNull()).withColumn("_k", text_key("recruiter_name"))


def recruiter_workload(t: Tables, k: int = 20) -> DataFrame:
    """Requisitions per recruiter by status, for the ``k`` busiest recruiters."""
    s = F.col("status")
    out = _with_recruiter(t.reqs).groupBy("_k").agg(
        F.min("recruiter_name").alias("recruiter_name"),
        F.count(F.lit(1)).alias("total_reqs"),
        F.count_if(s == "open").alias("open_reqs"),
        F.count_if(s == "on_hold").alias("on_hold_reqs"),
        F.count_if(s == "filled").alias("filled_reqs"),
        F.count_if(s == "cancelled").alias("cancelled_reqs"),
    )
    return top_k(out, [F.desc("total_reqs"), F.col("recruiter_name")], k).drop("_k")


def recruiter_fill_rate(t: Tables, min_closed: int = 5) -> DataFrame:
    """Share of each recruiter's closed requisitions that were filled rather than cancelled."""
    s = F.col("status")
    out = _with_recruiter(t.reqs).groupBy("_k").agg(
        F.min("recruiter_name").alias("recruiter_name"),
        F.count_if(s.isin("filled", "cancelled")).alias("closed_reqs"),
        F.count_if(s == "filled").alias("filled_reqs"),
        F.count_if(s == "cancelled").alias("cancelled_reqs"),
    ).where(F.col("closed_reqs") >= min_closed)
    return out.select(
        "recruiter_name", "closed_reqs", "filled_reqs", "cancelled_reqs",
        pct("filled_reqs", "closed_reqs").alias("fill_rate_pct"),
    ).orderBy(F.desc("fill_rate_pct"), "recruiter_name")


def recruiter_ttf(t: Tables, min_fills: int = 5) -> DataFrame:
    """Time to fill per recruiter with at least ``min_fills`` fills, fastest median first."""
    s = fill_stats(_with_recruiter(fills(t)), ["_k"], labels={"recruiter_name": "recruiter_name"})
    return s.where(F.col("n") >= min_fills).select(
        "recruiter_name",
        F.col("n").alias("filled_reqs"),
        F.col("avg_days").alias("avg_days_to_fill"),
        F.col("p25").cast("long").alias("p25_days"),
        F.col("median").cast("long").alias("median_days"),
        F.col("p75").cast("long").alias("p75_days"),
    ).orderBy("median_days", "recruiter_name")


def recruiter_offer_acceptance(t: Tables, min_offers: int = 10) -> DataFrame:
    """First-offer acceptance per recruiter."""
    return acceptance_by(first_offers_with_roles(t), "recruiter_name", text_key("recruiter_name"), min_offers)


def recruiter_by_department(t: Tables, k: int = 30) -> DataFrame:
    """Requisitions per recruiter and department, the ``k`` largest combinations."""
    rows = t.reqs.where(F.col("recruiter_name").isNotNull() & F.col("department").isNotNull())
    s = F.col("status")
    out = rows.groupBy(text_key("recruiter_name").alias("_kr"), text_key("department").alias("_kd")).agg(
        F.min("recruiter_name").alias("recruiter_name"),
        F.min("department").alias("department"),
        F.count(F.lit(1)).alias("total_reqs"),
        F.count_if(s == "open").alias("open_reqs"),
        F.count_if(s == "filled").alias("filled_reqs"),
    )
    return (
        top_k(out, [F.desc("total_reqs"), F.col("recruiter_name"), F.col("department")], k)
        .select("recruiter_name", "department", "total_reqs", "open_reqs", "filled_reqs")
    )
