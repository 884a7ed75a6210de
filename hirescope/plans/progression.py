"""How far applications get, by every combination of source, candidate country and department."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.expressions import pct, text_key
from hirescope.plans.common import MILESTONES
from hirescope.schema import Tables

DIMENSIONS = ("source", "location_country", "department")


def labelled(table: DataFrame, column: str) -> DataFrame:
    """(id, ``column``) with every value replaced by the smallest spelling that compares equal to it.

    Spellings are compared among their distinct values, so a value that most rows
    share is never sorted or shuffled row by row.  Rows that repeat an id count once.
    """
    spellings = table.where(F.col(column).isNotNull()).select(column).distinct()
    labels = spellings.select(
        F.col(column).alias("_spelling"),
        F.min(column).over(Window.partitionBy(text_key(column))).alias("_label"))
    rows = table.groupBy("id").agg(F.min(column).alias(column))
    return rows.join(labels, F.col(column) == F.col("_spelling"), "left").select("id", F.col("_label").alias(column))


def progression_cube(t: Tables) -> DataFrame:
    """Applications, shares reaching each milestone and share hired, with all subtotals.

    Every application counts once, however many stage rows it has.  Applications are
    first counted per full combination; only those counts are expanded into the eight
    groupings.  ``grouped_by`` tells a subtotal from a missing value: it names the
    columns that a row is grouped by, and is empty for the grand total.
    """
    reached = t.stages.where(F.col("stage_name").isin(*MILESTONES)).groupBy(F.col("application_id").alias("id")).agg(
        *[F.max(F.col("stage_name") == m).alias(m) for m in MILESTONES])
    apps = t.apps.select("id", "candidate_id", "requisition_id", "source", "status").join(reached, "id", "left")
    people = labelled(t.cands, "location_country").withColumnRenamed("id", "candidate_id")
    roles = labelled(t.reqs, "department").withColumnRenamed("id", "requisition_id")
    rows = apps.join(people, "candidate_id", "left").join(roles, "requisition_id", "left")
    counted = rows.groupBy(*DIMENSIONS).agg(
        F.count(F.lit(1)).alias("applications"), F.count_if(F.col("status") == "hired").alias("hired"),
        *[F.count_if(m).alias(m) for m in MILESTONES])

    cube = counted.cube(*DIMENSIONS).agg(
        *[F.when(F.grouping(d) == 0, F.lit(d)).alias(f"_by_{d}") for d in DIMENSIONS],
        *[F.sum(c).alias(f"_{c}") for c in ("applications", "hired", *MILESTONES)])
    return cube.select(
        F.concat_ws(",", *[f"_by_{d}" for d in DIMENSIONS]).alias("grouped_by"), *DIMENSIONS,
        F.col("_applications").alias("total_applications"),
        *[pct(f"_{m}", "_applications").alias(f"pct_reach_{m}") for m in MILESTONES],
        pct("_hired", "_applications").alias("pct_hired"))
