"""Batch jobs that chain the library's steps: gated publishing and the nightly refresh."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.plans import quality
from hirescope.schema import Tables, open_tables
from hirescope.session import prepare_session
from hirescope.sources import export
from hirescope.sources import tables as store
from hirescope.streaming import feed

log = logging.getLogger(__name__)


def write_scorecard(t: Tables, out_dir: str, as_of: dt.datetime = quality.DEFAULT_AS_OF) -> DataFrame:
    """Score every rule, write the scorecard to ``out_dir/scorecard`` and return it read back."""
    path = f"{out_dir.rstrip('/')}/scorecard"
    # Sorting first keeps the rule counts parallel; only the 39 sorted rows are merged into one file.
    quality.scorecard(t, as_of).orderBy("rule").coalesce(1).write.mode("errorifexists").parquet(path)
    return t.spark.read.parquet(path)


def publish_if_clean(t: Tables, release_dir: str, as_of: dt.datetime = quality.DEFAULT_AS_OF,
                     work_dir: str | None = None) -> DataFrame:
    """Replace the released copies of the five tables only when no quality rule fails.

    Returns one row: failed_rules, tolerated_rules, published.  Released copies
    are versioned (``replace_table``), so they change all at once per table or
    not at all.
    """
    card = write_scorecard(t, work_dir, as_of) if work_dir else quality.scorecard(t, as_of)
    counts = card.agg(F.count_if(F.col("verdict") == "fail").alias("failed"),
                      F.count_if(F.col("verdict") == "tolerated").alias("tolerated")).first()
    failed, tolerated = int(counts["failed"]), int(counts["tolerated"])
    published = failed == 0
    if published:
        for name, df in t.by_name().items():
            store.replace_table(df, name, f"{release_dir.rstrip('/')}/{name}")
    return t.spark.createDataFrame([(failed, tolerated, published)],
                                   "failed_rules bigint, tolerated_rules bigint, published boolean")


def nightly_refresh(spark: SparkSession, tables_dir: str, out_dir: str,
                    as_of: dt.datetime = quality.DEFAULT_AS_OF) -> DataFrame:
    """Ingest new stage changes, score the quality rules on the refreshed tables, export reports and tables.

    Steps and their outputs under ``out_dir``: ``landed`` and ``_checkpoint``
    (the feed stream), ``quarantine``, ``pipeline_stages`` (the upserted stage
    table), ``scorecard``, ``violations`` (every rule's rows, by rule), ``reports`` and ``tables`` (CSV).  Returns one row per
    step with its status and output location; a failed report export marks its
    step failed without hiding the others.
    """
    prepare_session(spark)
    out = out_dir.rstrip("/")
    t = open_tables(spark, tables_dir)
    steps = []
    feed.land_stage_feed(spark, feed.stream_path(spark, tables_dir), f"{out}/landed", f"{out}/_checkpoint", file_glob="*")
    landed = feed.read_landed(spark, f"{out}/landed")
    stages, quarantine = feed.upsert_stages(t.stages, landed, t.apps)
    quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    stages = store.replace_table(stages, "pipeline_stages", f"{out}/pipeline_stages")
    steps.append(("ingest_stage_feed", "ok", f"{out}/pipeline_stages"))
    refreshed = Tables(t.reqs, t.cands, t.apps, stages, t.offers)
    write_scorecard(refreshed, out, as_of)
    quality.all_violations(refreshed, as_of).write.mode("errorifexists").partitionBy("rule").parquet(
        f"{out}/violations")
    steps.append(("dq_scorecard", "ok", f"{out}/scorecard"))
    steps.append(("dq_violations", "ok", f"{out}/violations"))
    try:
        export.export_reports_csv(refreshed, f"{out}/reports")
        steps.append(("export_reports_csv", "ok", f"{out}/reports"))
    except export.ExportFailed:
        log.exception("report export failed")
        steps.append(("export_reports_csv", "failed", f"{out}/reports"))
    export.export_tables_csv(refreshed, f"{out}/tables")
    steps.append(("export_tables_csv", "ok", f"{out}/tables"))
    return spark.createDataFrame(steps, "step string, status string, output string")
