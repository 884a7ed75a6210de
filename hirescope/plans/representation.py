"""Pipeline representation reports by candidate country, education and experience.

Each joins applications to candidates, so a person counts once per application,
and drops a missing dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.expressions import band, ordinal, pct, round_div, text_key
from hirescope.operators.core import representation_lift
from hirescope.plans.common import apps_with_people, first_offers, milestone_reach, offers_with_apps
from hirescope.plans.offers import acceptance_by
from hirescope.plans.sources import progression_shares
from hirescope.schema import SOURCE, Tables

EXPERIENCE_EDGES = (2, 5, 10, 15)
EXPERIENCE_BANDS = ("0-2", "2-5", "5-10", "10-15", "15+")


def _countries(df: DataFrame) -> DataFrame:
    return df.where(F.col("location_country").isNotNull()).withColumn("_k", text_key("location_country"))


def country_distribution(t: Tables) -> DataFrame:
    """Applications per candidate country and their share of the pipeline."""
    rows = _countries(apps_with_people(t))
    out = rows.groupBy("_k").agg(
        F.min("location_country").alias("location_country"), F.count(F.lit(1)).alias("total_applications")
    )
    out = out.withColumn("_total", F.sum("total_applications").over(Window.partitionBy()))
    return out.select(
        "location_country", "total_applications", pct("total_applications", "_total").alias("pct_of_pipeline")
    ).orderBy(F.desc("total_applications"), "location_country")


def country_progression(t: Tables, min_applications: int = 100) -> DataFrame:
    """Per candidate country: shares reaching screen, panel and offer stages, and share hired."""
    apps = _countries(apps_with_people(t, t.apps.select("id", "candidate_id", "status")))
    reach = milestone_reach(apps, t.stages, ["_k"])
    labels = apps.groupBy("_k").agg(F.min("location_country").alias("location_country"))
    reach = reach.join(labels, "_k").where(F.col("total_applications") >= min_applications)
    return progression_shares(reach, "location_country").orderBy(F.desc("pct_hired"), "location_country")


def education_lift(t: Tables) -> DataFrame:
    """Hire share over applicant share per education level, from unrounded shares."""
    rows = apps_with_people(t).where(F.col("highest_education_level").isNotNull())
    out = representation_lift(rows, "highest_education_level", F.col("status") == "hired")

    def whole(name: str) -> Column:
        """A count whose products do not overflow."""
        return F.col(name).cast("decimal(19,0)")

    return out.select(
        "highest_education_level", F.col("_rows").alias("all_applicants"),
        pct("_rows", "_n").alias("all_applicants_pct"),
        F.col("_selected").alias("hires"),
        pct("_selected", "_h").alias("hired_pct"),
        round_div(whole("_selected") * whole("_n"), whole("_h") * whole("_rows"), 2).alias("lift"),
    ).orderBy(F.desc("lift"), "highest_education_level")


def experience_bands(t: Tables) -> DataFrame:
    """Applications, hires and hire rate per band of years of experience."""
    rows = apps_with_people(t).where(F.col("years_of_experience").isNotNull())
    rows = rows.withColumn("experience_band", band("years_of_experience", EXPERIENCE_EDGES, EXPERIENCE_BANDS))
    out = rows.groupBy("experience_band").agg(
        F.count(F.lit(1)).alias("total_applications"), F.count_if(F.col("status") == "hired").alias("total_hires")
    )
    whole = Window.partitionBy()
    out = out.withColumn("_n", F.sum("total_applications").over(whole)).withColumn("_h", F.sum("total_hires").over(whole))
    return out.select(
        "experience_band", "total_applications",
        pct("total_applications", "_n").alias("pct_of_applicants"),
        "total_hires",
        pct("total_hires", "_h").alias("pct_of_hires"),
        pct("total_hires", "total_applications").alias("hire_rate_pct"),
    ).orderBy(ordinal("experience_band", EXPERIENCE_BANDS))


def country_offer_acceptance(t: Tables, min_offers: int = 10) -> DataFrame:
    """First-offer acceptance per candidate country."""
    v1 = offers_with_apps(t, first_offers(t).select("id", "application_id", "status"))
    cands = t.cands.select(F.col("id").alias("candidate_id"), "location_country")
    return acceptance_by(v1.join(cands, "candidate_id"), "location_country", text_key("location_country"), min_offers)


def source_country_mix(t: Tables) -> DataFrame:
    """Share of each candidate country within each application source."""
    rows = _countries(apps_with_people(t))
    out = rows.groupBy("source", "_k").agg(
        F.min("location_country").alias("location_country"), F.count(F.lit(1)).alias("applications")
    )
    out = out.withColumn("_total", F.sum("applications").over(Window.partitionBy("source")))
    return out.select(
        "source", "location_country", "applications", pct("applications", "_total").alias("pct_of_source")
    ).orderBy(ordinal("source", SOURCE), F.desc("applications"), "location_country")
