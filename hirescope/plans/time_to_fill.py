"""Time-to-fill reports.

A fill is a filled requisition with an opening time joined to one of its
hired applications; a requisition with two hires counts twice.  Time to fill
ends when the hire applied.  Quartiles are floor-rank (see ``rank_quantiles``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.expressions import ordinal, text_key
from hirescope.operators.core import top_k
from hirescope.plans.common import fill_stats, fills
from hirescope.schema import SENIORITY, Tables


def _stat_cols(count_name: str = "filled_requisitions", quartiles: bool = True) -> list:
    cols = [F.col("n").alias(count_name), F.col("avg_days").alias("avg_days_to_fill")]
    names = ("p25", "median", "p75") if quartiles else ("median",)
    return cols + [F.col(q).cast("long").alias(f"{q}_days") for q in names]


def ttf_overall(t: Tables) -> DataFrame:
    """One row: fills, mean days (1 decimal) and floor-rank quartiles."""
    return fill_stats(fills(t)).select(*_stat_cols())


def ttf_by_department(t: Tables, min_fills: int = 10) -> DataFrame:
    """Time to fill per department with at least ``min_fills`` fills, slowest median first."""
    f = fills(t).where(F.col("department").isNotNull()).withColumn("_k", text_key("department"))
    s = fill_stats(f, ["_k"], labels={"department": "department"}).where(F.col("n") >= min_fills)
    return s.select("department", *_stat_cols()).orderBy(F.desc("median_days"), "department")


def ttf_by_seniority(t: Tables) -> DataFrame:
    """Time to fill per seniority level."""
    f = fills(t).where(F.col("seniority_level").isNotNull())
    s = fill_stats(f, ["seniority_level"])
    return s.select(
        ordinal("seniority_level", SENIORITY).alias("seniority_order"), "seniority_level", *_stat_cols()
    ).orderBy("seniority_order")


def ttf_by_quarter(t: Tables) -> DataFrame:
    """Time to fill per calendar quarter of opening; quarters without fills are absent."""
    f = fills(t).withColumn("year", F.year("opened_at")).withColumn("quarter", F.quarter("opened_at"))
    s = fill_stats(f, ["year", "quarter"])
    return s.select(
        F.col("year").cast("int").alias("year"),
        F.col("quarter").cast("int").alias("quarter"),
        F.concat(F.col("year").cast("string"), F.lit("-Q"), F.col("quarter").cast("string")).alias("period"),
        *_stat_cols(quartiles=False),
    ).orderBy("year", "quarter")


def ttf_slowest(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` slowest fills with their requisition; ties broken by application id."""
    return (
        top_k(fills(t), [F.desc("days_to_fill"), F.col("application_id")], k)
        .select(
            "req_code", "title", "department", "seniority_level", "location",
            F.to_date("opened_at").alias("opened_at"),
            F.to_date("applied_at").alias("hired_at"),
            F.col("days_to_fill").cast("long").alias("days_to_fill"),
        )
    )
