"""Shared bases of the reports: fills, first offers, role and candidate context, stage milestones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.expressions import round_div, whole_days
from hirescope.operators.core import rank_quantiles
from hirescope.schema import Tables

MILESTONES = ("recruiter_screen", "panel_interview", "offer")


def fills(t: Tables) -> DataFrame:
    """Filled requisitions with an opening time joined to their hired applications; one row per hire.

    ``days_to_fill`` runs from the opening to the hire's application time.
    """
    reqs = t.reqs.where((F.col("status") == "filled") & F.col("opened_at").isNotNull()).select(
        F.col("id").alias("requisition_id"), "req_code", "title", "department", "seniority_level", "location",
        "recruiter_name", "opened_at",
    )
    hires = t.apps.where(F.col("status") == "hired").select(
        F.col("id").alias("application_id"), "requisition_id", "applied_at", "source",
    )
    return hires.join(reqs, "requisition_id").withColumn("days_to_fill", whole_days("opened_at", "applied_at"))


def apps_with_roles(t: Tables, apps: DataFrame | None = None) -> DataFrame:
    """Applications joined to their requisition (inner), with the role columns reports group by."""
    apps = t.apps if apps is None else apps
    reqs = t.reqs.select(
        F.col("id").alias("requisition_id"), "department", "seniority_level", "location", "recruiter_name",
        "opened_at", F.col("status").alias("req_status"), "salary_range_min", "salary_range_max",
    )
    return apps.join(reqs, "requisition_id")


def apps_with_people(t: Tables, apps: DataFrame | None = None) -> DataFrame:
    """Applications joined to their candidate (inner); a person counts once per application."""
    apps = t.apps if apps is None else apps
    cands = t.cands.select(
        F.col("id").alias("candidate_id"), "location_country", "highest_education_level", "years_of_experience",
    )
    return apps.join(cands, "candidate_id")


def offers_with_apps(t: Tables, offers: DataFrame) -> DataFrame:
    """Offers joined to their application; the application's status becomes ``app_status``."""
    apps = t.apps.select(
        F.col("id").alias("application_id"), "candidate_id", "requisition_id", F.col("status").alias("app_status"),
    )
    return offers.join(apps, "application_id")


def first_offers(t: Tables) -> DataFrame:
    return t.offers.where(F.col("offer_version") == 1)


def fill_stats(df: DataFrame, by: Sequence[str] = (), labels: dict[str, str | Column] | None = None) -> DataFrame:
    """Fill count, exact mean days (1 decimal) and floor-rank quartiles of ``days_to_fill``."""
    q = rank_quantiles(df, "days_to_fill", by, labels=labels)
    return q.withColumn("avg_days", round_div("sum_value", "n", 1))


def milestone_reach(apps: DataFrame, stages: DataFrame, by: Sequence[str], milestones: Sequence[str] = MILESTONES) -> DataFrame:
    """Per group: weighted applications, distinct applications reaching each milestone, weighted hires.

    An application's weight is the product over milestones of max(1, its rows
    there), which is the row count of left-joining it to each milestone in
    turn.  Stage rows are reduced to one row per application before the join.
    """
    per_app = (
        stages.where(F.col("stage_name").isin(*milestones))
        .groupBy(F.col("application_id").alias("id"))
        .agg(*[F.count_if(F.col("stage_name") == m).alias(f"_n_{m}") for m in milestones])
    )
    joined = apps.join(per_app, "id", "left")
    weight = F.lit(1).cast("long")
    for m in milestones:
        weight = weight * F.greatest(F.lit(1).cast("long"), F.coalesce(F.col(f"_n_{m}"), F.lit(0)).cast("long"))
    per_id = joined.groupBy(*by, "id").agg(
        F.sum(weight).alias("_w"),
        F.sum(F.when(F.col("status") == "hired", weight).otherwise(0)).alias("_wh"),
        *[F.max(F.coalesce(F.col(f"_n_{m}"), F.lit(0))).alias(f"_n_{m}") for m in milestones],
    )
    return per_id.groupBy(*by).agg(
        F.sum("_w").alias("total_applications"),
        F.sum("_wh").alias("_hired_w"),
        *[F.count_if(F.col(f"_n_{m}") > 0).alias(f"_reach_{m}") for m in milestones],
    )
