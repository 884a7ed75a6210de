"""Context joins that give per-application inputs to downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.operators.core import unmatched
from hirescope.schema import Tables


def application_context(t: Tables) -> DataFrame:
    """Applications with the department and seniority of their requisition (orphans dropped)."""
    reqs = t.reqs.select(F.col("id").alias("requisition_id"), "department", "seniority_level")
    return t.apps.join(reqs, "requisition_id").select(
        F.col("id").alias("application_id"), "candidate_id", "requisition_id", "status", "applied_at",
        "department", "seniority_level")


def _role_band(t: Tables) -> DataFrame:
    return t.reqs.select(F.col("id").alias("requisition_id"), "seniority_level", "salary_range_min",
                         "salary_range_max")


def offer_stage_context(t: Tables) -> DataFrame:
    """Offer-stage rows with their application's status, seniority, salary band and the stage's times."""
    stages = t.stages.where(F.col("stage_name") == "offer").select(
        "application_id", F.col("id").alias("stage_id"), F.col("entered_at").alias("offer_entered_at"),
        F.col("exited_at").alias("offer_exited_at"))
    apps = t.apps.select(F.col("id").alias("application_id"), "requisition_id", "status")
    return stages.join(apps, "application_id").join(_role_band(t), "requisition_id").select(
        "application_id", "stage_id", "status", "seniority_level", "salary_range_min", "salary_range_max",
        "offer_entered_at", "offer_exited_at")


def applications_without_offer_stage(t: Tables) -> DataFrame:
    """Applications that never reached the offer stage, with seniority and salary band."""
    offer_apps = t.stages.where(F.col("stage_name") == "offer").select(F.col("application_id").alias("id"))
    apps = unmatched(t.apps.select("id", "requisition_id", "status"), offer_apps, "id")
    return apps.join(_role_band(t), "requisition_id").select(
        F.col("id").alias("application_id"), "status", "seniority_level", "salary_range_min", "salary_range_max")
