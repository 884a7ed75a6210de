"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def prepare_session(spark: SparkSession, shuffle_partitions: int | None = None,
                    advisory_partition_bytes: str | None = None) -> SparkSession:
    """Pin the settings that results depend on, and optionally size shuffles for the cluster.

    Whole-day differences on zone-less times must not cross a daylight-saving
    change, so the session time zone is UTC.  Adaptive execution re-plans
    joins and shuffle sizes at run time and splits skewed join partitions.

    On a large cluster pass a generous ``shuffle_partitions`` (for example a few
    times the total cores, so each shuffle partition of the largest table stays
    well under executor memory) and an ``advisory_partition_bytes`` such as
    ``"256m"``; adaptive execution then merges the small partitions of
    aggregated stages back together.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if advisory_partition_bytes:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory_partition_bytes)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write intermediate and result tables below it.  It must be set by the
    cluster or the caller; the library never picks a machine-local folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/hirescope/{job}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame, rows_per_task: int = 500_000) -> DataFrame:
    """The rows, computed once into the shared checkpoint folder, in as many partitions as they need.

    A small result that comes out of a wide shuffle would otherwise start a task, and
    leave shuffle files, for each of that shuffle's partitions in every later step.
    """
    stored = df.checkpoint(eager=True)
    return stored.coalesce(max(1, -(-stored.count() // rows_per_task)))
