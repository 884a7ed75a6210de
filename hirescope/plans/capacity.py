"""Where applications wait, how long they take, and how many hires they will still bring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.expressions import round_div, whole_days
from hirescope.operators.core import rank_quantiles
from hirescope.schema import Tables

CLOSED = ("hired", "rejected", "withdrawn")
DEFAULT_LAST_DAY = dt.date(2025, 10, 31)


def stage_backlog_by_day(t: Tables, last_day: dt.date = DEFAULT_LAST_DAY) -> DataFrame:
    """Visits begun, ended and still waiting at the end of each calendar day, per stage.

    Every visit is an entry and perhaps an exit; they are counted per day and stage
    before anything is sorted.  A gapless calendar of zero counts joins them, and
    running totals over it give the visits still waiting.  Visits that end before they
    begin are left out.
    """
    visits = t.stages.where(F.col("entered_at").isNotNull() & ~F.coalesce(F.col("exited_at") < F.col("entered_at"), F.lit(False)))
    moves = visits.select("stage_name", F.explode(F.array(
        F.struct(F.to_date("entered_at").alias("day"), F.lit(1).alias("entered"), F.lit(0).alias("exited")),
        F.struct(F.to_date("exited_at").alias("day"), F.lit(0).alias("entered"), F.lit(1).alias("exited")),
    )).alias("move")).select("move.day", "stage_name", "move.entered", "move.exited").where(F.col("day") <= F.lit(last_day))

    first = visits.agg(F.to_date(F.min("entered_at"))).scalar()
    days = F.when(first <= F.lit(last_day), F.sequence(first, F.lit(last_day)))
    calendar = visits.select("stage_name").distinct().select(
        F.explode(days).alias("day"), "stage_name", F.lit(0).alias("entered"), F.lit(0).alias("exited"))
    counted = moves.unionByName(calendar).groupBy("day", "stage_name").agg(
        F.sum("entered").alias("entered"), F.sum("exited").alias("exited"))
    until = Window.partitionBy("stage_name").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counted.withColumn("waiting", F.sum(F.col("entered") - F.col("exited")).over(until))


def headcount_forecast(t: Tables) -> DataFrame:
    """Expected hires per open requisition from its active applications, against its headcount.

    A stage's hire rate is the share of closed applications that were hired among those
    with a visit to it.  Each active application counts with the rate of the stage where
    it stands: that of its last position, or 'applied' before its first visit.
    """
    visits = t.stages.groupBy(F.col("application_id").alias("id")).agg(
        F.collect_set("stage_name").alias("visited"),  # at most every stage name once
        F.max_by("stage_name", F.struct("stage_order", "entered_at", "id")).alias("stage_name"))
    apps = t.apps.select("id", "requisition_id", "status").join(visits, "id", "left")
    closed = apps.where(F.col("status").isin(*CLOSED))
    rates = closed.select("status", F.explode("visited").alias("stage_name")).groupBy("stage_name").agg(
        (F.count_if(F.col("status") == "hired") / F.count(F.lit(1))).alias("rate"))

    standing = apps.where(F.col("status").isin("hired", "active")).groupBy(
        "requisition_id", F.coalesce("stage_name", F.lit("applied")).alias("stage_name")).agg(
        F.count_if(F.col("status") == "hired").alias("hires"), F.count_if(F.col("status") == "active").alias("active"))
    expected = standing.join(rates, "stage_name", "left").groupBy("requisition_id").agg(
        F.sum("hires").alias("hires"), F.sum("active").alias("active"),
        F.sum(F.col("active") * F.coalesce("rate", F.lit(0.0))).alias("expected"))
    roles = t.reqs.where(F.col("status") == "open").select(F.col("id").alias("requisition_id"), "headcount")
    none = F.lit(0).cast("long")
    return roles.join(expected, "requisition_id", "left").select(
        "requisition_id", "headcount", F.coalesce("hires", none).alias("hires"),
        F.coalesce("active", none).alias("active_applications"), F.coalesce("expected", F.lit(0.0)).alias("expected_hires"),
    ).withColumn("expected_gap", F.col("headcount") - F.col("hires") - F.col("expected_hires"))


def stage_time_in_pipeline(t: Tables) -> DataFrame:
    """Whole days from application to the final stage, per application status and source.

    The final stage is the one at the last position; of several there, the one entered latest.
    """
    final = t.stages.groupBy(F.col("application_id").alias("id")).agg(F.max(F.struct("stage_order", "entered_at")).alias("final"))
    rows = t.apps.select("id", "status", "source", "applied_at").join(final, "id").withColumn(
        "days", whole_days("applied_at", "final.entered_at"))
    q = rank_quantiles(rows, "days", ["status", "source"])
    return q.select("status", "source", F.col("n").alias("applications"), round_div("sum_value", "n", 1).alias("avg_days"),
                    *[F.col(c).cast("long").alias(f"{c}_days") for c in ("p25", "median", "p75")])
