"""Hiring-funnel reports: stage reach, advance and drop-off, stage durations and outcomes.

The funnel counts presence, not sequence: an application counts at every
stage where it has a row, so later stages may exceed earlier ones.  Stage rows
are reduced to one row per (group, stage, application) with an "advanced"
flag, then counted per (group, stage).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.expressions import ordinal, pct, text_key, whole_days
from hirescope.operators.core import funnel, rank_quantiles
from hirescope.plans.common import apps_with_roles
from hirescope.schema import OUTCOME, SENIORITY, STAGE, Tables


def funnel_overall(t: Tables) -> DataFrame:
    """Per stage: applications that reached it, their share of all applications, advance and drop-off rates."""
    events = t.stages.where(F.col("stage_name").isin(*STAGE))
    total = t.apps.agg(F.count(F.lit(1)).alias("_total"))
    counts = funnel(events, total, "application_id", "stage_name", F.col("outcome") == "advanced")
    at, adv = F.col("applications_at_stage"), F.col("applications_advanced")
    return counts.select(
        ordinal("stage_name", STAGE).alias("stage_order"),
        "stage_name",
        at,
        pct(at, "_total").alias("pct_of_all_applicants"),
        adv,
        pct(adv, at).alias("advance_rate_pct"),
        pct(at - adv, at).alias("drop_off_rate_pct"),
    ).orderBy("stage_order")


def _funnel_by(t: Tables, group_col: str, key, min_total: int, total_name: str, pct_name: str) -> DataFrame:
    apps = apps_with_roles(t, t.apps.select(F.col("id").alias("application_id"), "requisition_id")).where(
        F.col(group_col).isNotNull()
    ).select("application_id", key.alias("_k"), F.col(group_col).alias("_label"))
    totals = (
        apps.groupBy("_k")
        .agg(F.min("_label").alias(group_col), F.count(F.lit(1)).alias(total_name))
        .where(F.col(total_name) >= min_total)
    )
    # Stage rows are tagged with their group by a join on application id; the funnel then reduces
    # them per (group, stage, application) on the join's partitioning, without another exchange.
    events = t.stages.select("application_id", "stage_name", "outcome").join(
        apps.select("application_id", "_k"), "application_id")
    at = F.col("applications_at_stage")
    return (
        funnel(events, totals, "application_id", "stage_name", F.col("outcome") == "advanced", by=["_k"])
        .select(
            group_col,
            ordinal("stage_name", STAGE).alias("stage_order"),
            "stage_name",
            total_name,
            at,
            pct(at, total_name).alias(pct_name),
            pct("applications_advanced", at).alias("advance_rate_pct"),
        )
    )


def funnel_by_department(t: Tables, min_applications: int = 10) -> DataFrame:
    """Funnel per department (departments with at least ``min_applications`` applications)."""
    out = _funnel_by(t, "department", text_key("department"), min_applications, "total_dept_applications",
                     "pct_of_dept_applicants")
    return out.orderBy("department", "stage_order")


def funnel_by_seniority(t: Tables) -> DataFrame:
    """Funnel per seniority level of the requisition."""
    out = _funnel_by(t, "seniority_level", F.col("seniority_level"), 0, "total_seniority_applications",
                     "pct_of_seniority_applicants")
    return out.orderBy(ordinal("seniority_level", SENIORITY), "stage_order")


def completed_stage_days(stages: DataFrame) -> DataFrame:
    """Completed stage visits in the stage domain with whole days spent in them."""
    return stages.where(
        F.col("stage_name").isin(*STAGE) & F.col("exited_at").isNotNull() & (F.col("exited_at") >= F.col("entered_at"))
    ).withColumn("days", whole_days("entered_at", "exited_at"))


def stage_duration(t: Tables) -> DataFrame:
    """Floor-rank quartiles of whole days spent per stage over completed visits."""
    q = rank_quantiles(completed_stage_days(t.stages), "days", ["stage_name"])
    return q.select(
        ordinal("stage_name", STAGE).alias("stage_order"),
        "stage_name",
        F.col("n").alias("completed_stages"),
        F.col("p25").cast("long").alias("p25_days"),
        F.col("median").cast("long").alias("median_days"),
        F.col("p75").cast("long").alias("p75_days"),
    ).orderBy("stage_order")


def stage_outcomes(t: Tables) -> DataFrame:
    """Outcome distribution of stage rows within each stage."""
    rows = t.stages.where(F.col("stage_name").isin(*STAGE) & F.col("outcome").isNotNull())
    counts = rows.groupBy("stage_name", "outcome").agg(F.count(F.lit(1)).alias("count"))
    counts = counts.withColumn("_total", F.sum("count").over(Window.partitionBy("stage_name")))
    return counts.select(
        ordinal("stage_name", STAGE).alias("stage_order"),
        "stage_name",
        "outcome",
        "count",
        pct("count", "_total").alias("pct_of_stage"),
    ).orderBy("stage_order", ordinal("outcome", OUTCOME))
