"""The stage feed: raw stage changes arriving after the snapshot.

``conform_stage_feed`` casts raw rows to the stage table's types and domains and
lists the fields it could not convert.

``land_stage_feed`` reads the feed as a stream (declared schema, no inference)
and lands every delivered row, conformed, in a Parquet table partitioned by
micro-batch id.  Each batch overwrites only its own partition, and the stream's
checkpoint records which batches are done, so a restart at any point neither
loses nor repeats a delivery.

Everything downstream is a function of the landed deliveries alone, never of
how they were batched:

* ``upsert_stages`` — valid changes, one per event, the latest per stage row,
  merged into the stage snapshot by id; invalid changes go to quarantine.
* ``feed_quality_by_day`` — per arrival day, changes failing each check.
* ``stage_changes_by_day`` — per change day and stage, on-time and late events;
  a day is reported once its lateness allowance has passed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.schema import OUTCOME, RATING, STAGE, STAGE_FEED_SCHEMA, read_parquet_table

STAGE_COLUMNS = ("id", "application_id", "stage_name", "stage_order", "entered_at", "exited_at", "outcome",
                 "interviewer_name", "scorecard_rating", "notes")
TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss'Z'")
LATENESS_DAYS = 2


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def _enum(raw: Column, domain: tuple[str, ...]) -> Column:
    v = F.replace(F.lower(F.trim(raw)), F.lit(" "), F.lit("_"))
    return F.when(v.isin(*domain), v)


def _time(raw: Column) -> Column:
    parsed = F.coalesce(*[F.try_to_timestamp(raw, F.lit(fmt)) for fmt in TIME_FORMATS])
    return parsed.cast("timestamp_ntz")


def conform_stage_feed(feed: DataFrame) -> DataFrame:
    """One row per delivered row, typed like the stage table, with ``bad_fields`` naming what failed.

    Session time zone must be UTC (``prepare_session``): ISO times with 'Z' keep their UTC wall clock.
    """
    outcome_raw = F.col("outcome")
    conv = {
        "stage_name": _enum(F.col("stage_name"), STAGE),
        "entered_at": _time(F.col("entered_at")),
        "exited_at": _time(F.col("exited_at")),
        "outcome": F.when(_blank(outcome_raw), F.lit("pending")).otherwise(_enum(outcome_raw, OUTCOME)),
        "scorecard_rating": _enum(F.col("scorecard_rating"), RATING),
    }
    bad = F.filter(
        F.array(*[F.when(~_blank(F.col(c)) & conv[c].isNull(), F.lit(c)) for c in
                  ("stage_name", "entered_at", "exited_at", "outcome", "scorecard_rating")]),
        lambda x: x.isNotNull(),
    )
    return feed.select(
        "event_id", "stage_id", "application_id",
        conv["stage_name"].alias("stage_name"),
        "stage_order",
        conv["entered_at"].alias("entered_at"),
        conv["exited_at"].alias("exited_at"),
        conv["outcome"].alias("outcome"),
        "interviewer_name",
        conv["scorecard_rating"].alias("scorecard_rating"),
        "notes",
        "changed_at", "received_at",
        bad.alias("bad_fields"),
        # Raw emptiness, kept for the validity checks downstream.
        _blank(F.col("exited_at")).alias("_exit_blank"),
        _blank(F.col("scorecard_rating")).alias("_rating_blank"),
        _blank(F.col("entered_at")).alias("_entry_blank"),
    )


def conformed_view(feed: DataFrame) -> DataFrame:
    """``conform_stage_feed`` without the helper columns."""
    return conform_stage_feed(feed).drop("_exit_blank", "_rating_blank", "_entry_blank")


def stream_path(spark: SparkSession, tables_dir: str) -> str:
    """Where a stream finds the feed stored as ``stage_feed.parquet`` under ``tables_dir``, a file or a folder of files.

    A stream accepts a single file only through a pattern, so the last letter is written as one.
    """
    # A pattern without a match would be an empty stream; reading the table reports that it is missing.
    read_parquet_table(spark, tables_dir, "stage_feed")
    return f"{tables_dir.rstrip('/')}/stage_feed.parque[t]"


def land_stage_feed(spark: SparkSession, feed_dir: str, landing: str, checkpoint: str,
                    file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                    on_batch: Callable[[SparkSession, int], None] | None = None) -> None:
    """Stream the raw feed files in ``feed_dir`` matching ``file_glob`` into the landing table,
    until all input available at start is processed.

    ``on_batch(spark, batch_id)`` runs after each batch has landed; it must be
    idempotent per batch id, since a restarted stream replays its last batch.
    """
    reader = spark.readStream.schema(STAGE_FEED_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = conform_stage_feed(reader.parquet(feed_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Overwriting the batch's own partition makes a replayed batch idempotent.
        batch.write.mode("overwrite").parquet(f"{landing.rstrip('/')}/batch_id={batch_id}")
        if on_batch is not None:
            on_batch(batch.sparkSession, batch_id)

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_landed(spark: SparkSession, landing: str, up_to_batch: int | None = None) -> DataFrame:
    """The landed deliveries, optionally only those of batches up to ``up_to_batch``."""
    landed = spark.read.parquet(landing)
    if up_to_batch is not None:
        landed = landed.where(F.col("batch_id") <= up_to_batch)
    return landed.drop("batch_id")


def append_change(results: str, batch_id: int, now: DataFrame, before: DataFrame | None,
                  keys: Sequence[str], measures: Sequence[str]) -> None:
    """Append to ``results`` what batch ``batch_id`` changed: ``now`` minus ``before``, per key.

    Summing the appended rows per key over all batches gives ``now`` of the last
    batch, however the input was split into batches.  The batch's partition is
    overwritten, so a replayed batch is not counted twice.
    """
    if before is None:
        change = now
    else:
        neg = before.select(*keys, *[(-F.col(m)).alias(m) for m in measures])
        change = now.select(*keys, *measures).unionByName(neg).groupBy(*keys).agg(
            *[F.sum(m).alias(m) for m in measures])
    nonzero = F.lit(False)
    for m in measures:
        nonzero = nonzero | (F.col(m) != 0)
    change.where(nonzero).write.mode("overwrite").parquet(f"{results.rstrip('/')}/batch_id={batch_id}")


def read_results(spark: SparkSession, results: str, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """The running totals of an appended results table, one row per key with any non-zero measure."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(results)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        types = {"change_date": "date", "received_date": "date"}
        schema = ", ".join(f"{k} {types.get(k, 'string')}" for k in keys) + ", " + ", ".join(f"{m} bigint" for m in measures)
        return spark.createDataFrame([], schema)
    totals = spark.read.parquet(results).groupBy(*keys).agg(*[F.sum(m).cast("long").alias(m) for m in measures])
    nonzero = F.lit(False)
    for m in measures:
        nonzero = nonzero | (F.col(m) != 0)
    return totals.where(nonzero)


def first_deliveries(landed: DataFrame) -> DataFrame:
    """One row per event_id: the content of its earliest delivery and ``first_received_at``.

    A partial aggregate (``min_by`` over arrival time) picks it, so an event
    delivered very many times never gathers its copies in one task.
    """
    content = [c for c in landed.columns if c != "event_id"]
    first = landed.groupBy("event_id").agg(
        F.min_by(F.struct(*content), F.struct("received_at", "changed_at")).alias("_first"),
        F.min("received_at").alias("first_received_at"),
    )
    return first.select("event_id", *[F.col(f"_first.{c}").alias(c) for c in content], "first_received_at")


def repeat_deliveries_by_day(landed: DataFrame) -> DataFrame:
    """Per UTC arrival day, delivered rows beyond the first of their event_id."""
    per_day = landed.groupBy("event_id", F.to_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("received_at").alias("_day_first"))
    firsts = landed.groupBy("event_id").agg(F.min("received_at").alias("_first"))
    extra = per_day.join(firsts, "event_id").select(
        "received_date",
        (F.col("_rows") - F.when(F.col("_day_first") == F.col("_first"), 1).otherwise(0)).alias("_extra"))
    return extra.groupBy("received_date").agg(F.sum("_extra").alias("events")).where(F.col("events") > 0)


def change_validity(changes: DataFrame, apps: DataFrame) -> DataFrame:
    """Adds ``reasons``: why a change cannot be applied (empty when valid)."""
    known = apps.select(F.col("id").alias("application_id")).distinct().withColumn("_known", F.lit(True))
    j = changes.join(known, "application_id", "left")
    checks = [
        F.when(F.col("application_id").isNull(), F.lit("null_application")),
        F.when(F.col("application_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown_application")),
        F.when(F.col("stage_name").isNull(), F.lit("unknown_stage")),
        F.when(F.col("outcome").isNull(), F.lit("unknown_outcome")),
        F.when(F.col("entered_at").isNull(), F.lit("bad_entered_at")),
        F.when(~F.col("_exit_blank") & F.col("exited_at").isNull(), F.lit("bad_exited_at")),
        F.when(~F.col("_rating_blank") & F.col("scorecard_rating").isNull(), F.lit("bad_scorecard_rating")),
    ]
    return j.withColumn("reasons", F.filter(F.array(*checks), lambda x: x.isNotNull())).drop("_known")


def upsert_stages(snapshot: DataFrame, landed: DataFrame, apps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge the latest valid change per stage row into the snapshot by id.

    Returns (stage table, quarantine).  Copies of an event count once; among a
    stage row's valid changes the one with the latest ``changed_at`` wins, ties
    to the greatest ``event_id``.  One aggregate of a struct picks it, so no
    stage row's history is ever sorted.
    """
    judged = change_validity(first_deliveries(landed), apps)
    quarantine = judged.where(F.size("reasons") > 0).select(
        "event_id", "stage_id", "application_id", "changed_at", "first_received_at", "reasons")
    valid = judged.where(F.size("reasons") == 0)
    values = [c for c in STAGE_COLUMNS if c != "id"]
    latest = valid.groupBy(F.col("stage_id").alias("id")).agg(
        F.max(F.struct("changed_at", "event_id", *values)).alias("_c"))
    changed = latest.select("id", *[F.col(f"_c.{c}").alias(c) for c in values],
                            F.col("_c.changed_at").alias("updated_at"))
    created = snapshot.select("id", "created_at")
    changed = changed.join(created, "id", "left").withColumn(
        "created_at", F.coalesce("created_at", "updated_at"))
    kept = snapshot.select(*STAGE_COLUMNS, "created_at", "updated_at").join(changed.select("id"), "id", "left_anti")
    return kept.unionByName(changed), quarantine


def feed_quality_by_day(landed: DataFrame, apps: DataFrame) -> DataFrame:
    """Per UTC arrival day and check, how many new events (or extra deliveries) fail it."""
    events = first_deliveries(landed)
    applied = apps.groupBy(F.col("id").alias("application_id")).agg(F.min("applied_at").alias("_applied"))
    judged = change_validity(events, apps).join(applied, "application_id", "left")
    checks = [
        F.when(F.col("application_id").isNull(), F.lit("null_application")),
        F.when(F.array_contains("reasons", "unknown_application"), F.lit("unknown_application")),
        F.when(F.col("stage_name").isNull(), F.lit("unknown_stage")),
        F.when(F.col("outcome").isNull(), F.lit("unknown_outcome")),
        F.when(~F.col("_entry_blank") & F.col("entered_at").isNull(), F.lit("bad_entered_at")),
        F.when(~F.col("_exit_blank") & F.col("exited_at").isNull(), F.lit("bad_exited_at")),
        F.when(F.col("exited_at") < F.col("entered_at"), F.lit("exit_before_entry")),
        F.when(F.col("entered_at") < F.col("_applied"), F.lit("entered_before_application")),
    ]
    failed = judged.select(
        F.to_date("first_received_at").alias("received_date"),
        F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("check"),
    )
    checked = failed.groupBy("received_date", "check").agg(F.count(F.lit(1)).alias("events"))
    repeats = repeat_deliveries_by_day(landed).select(
        "received_date", F.lit("repeat_delivery").alias("check"), F.col("events").cast("long").alias("events"))
    return checked.unionByName(repeats).orderBy("received_date", "check")


def stage_changes_by_day(landed: DataFrame, final: bool = True) -> DataFrame:
    """Per change day and stage: events on time and late (first arrival more than two days after the day).

    Unless ``final``, only days whose allowance has passed by the latest arrival are reported.
    """
    events = first_deliveries(landed).where(F.col("stage_name").isNotNull())
    day = F.to_date("changed_at")
    deadline = F.timestamp_add("DAY", F.lit(1 + LATENESS_DAYS), day.cast("timestamp_ntz"))
    rows = events.select(day.alias("change_date"), "stage_name",
                         (F.col("first_received_at") <= deadline).alias("_on_time"), deadline.alias("_deadline"))
    if not final:
        now = landed.agg(F.max("received_at")).scalar()
        rows = rows.where(F.col("_deadline") <= now)
    return rows.groupBy("change_date", "stage_name").agg(
        F.count_if(F.col("_on_time")).alias("events"),
        F.count_if(~F.col("_on_time")).alias("late_events"),
    ).orderBy("change_date", "stage_name")


CHANGE_KEYS, CHANGE_MEASURES = ("change_date", "stage_name"), ("events", "late_events")
CHECK_KEYS, CHECK_MEASURES = ("received_date", "check"), ("events",)


def stream_stage_changes_by_day(spark: SparkSession, feed_dir: str, work: str, file_glob: str = "*.parquet",
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the daily change count as a stream; returns the counts so far.

    After each micro-batch lands, the days whose two-day allowance has passed
    by the latest arrival are appended to ``work/daily_changes`` once, and
    events arriving for an already reported day are appended as late events,
    never dropped.  Days still inside their allowance when the input ends are
    included in the returned counts; the results table receives them once a
    later batch closes them.
    """
    landing, results = f"{work}/landed", f"{work}/daily_changes"

    def on_batch(s: SparkSession, batch_id: int) -> None:
        now = stage_changes_by_day(read_landed(s, landing, batch_id), final=False)
        before = stage_changes_by_day(read_landed(s, landing, batch_id - 1), final=False) if batch_id > 0 else None
        append_change(results, batch_id, now, before, CHANGE_KEYS, CHANGE_MEASURES)

    land_stage_feed(spark, feed_dir, landing, f"{work}/_checkpoint", file_glob, max_files_per_trigger, on_batch)
    landed = read_landed(spark, landing)
    reported = read_results(spark, results, CHANGE_KEYS, CHANGE_MEASURES)
    pending = stage_changes_by_day(landed, final=True).select(*CHANGE_KEYS, *CHANGE_MEASURES).unionByName(
        stage_changes_by_day(landed, final=False).select(
            *CHANGE_KEYS, *[(-F.col(m)).alias(m) for m in CHANGE_MEASURES]))
    total = reported.unionByName(pending).groupBy(*CHANGE_KEYS).agg(
        *[F.sum(m).cast("long").alias(m) for m in CHANGE_MEASURES])
    return total.where((F.col("events") != 0) | (F.col("late_events") != 0)).orderBy(*CHANGE_KEYS)


def stream_feed_quality_by_day(spark: SparkSession, feed_dir: str, apps: DataFrame, work: str,
                               file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the daily feed checks as a stream; each micro-batch appends the counts it adds to
    ``work/daily_checks``.  Returns the running totals, equal to a batch run over all deliveries."""
    landing, results = f"{work}/landed", f"{work}/daily_checks"

    def on_batch(s: SparkSession, batch_id: int) -> None:
        now = feed_quality_by_day(read_landed(s, landing, batch_id), apps)
        before = feed_quality_by_day(read_landed(s, landing, batch_id - 1), apps) if batch_id > 0 else None
        append_change(results, batch_id, now, before, CHECK_KEYS, CHECK_MEASURES)

    land_stage_feed(spark, feed_dir, landing, f"{work}/_checkpoint", file_glob, max_files_per_trigger, on_batch)
    return read_results(spark, results, CHECK_KEYS, CHECK_MEASURES).orderBy(*CHECK_KEYS)
