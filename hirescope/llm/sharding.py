"""Stable shards by jump consistent hashing.

A document's shard depends only on its id and the number of shards, and needs
no table of assignments.  When a shard is appended, only the documents that
move into it change place: about one in (shards + 1).

Defined results for odd input: a null text has no bytes and size 1; a null id
hashes like any other value; rows that repeat an id share its shard and take
slots of their own; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from hirescope.operators.sampling import sequence_number
from hirescope.session import shared_dir

SHARDS = 8


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard in 0..shards-1 of each 64-bit key.

    Each key draws a growing series of jumps from its own generator; the last
    jump below ``shards`` is its shard, so appending shards keeps earlier jumps.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    state = keys.astype(np.uint64)
    place = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    target = np.zeros(len(state), np.int64)
    while len(moving):
        place[moving] = target
        state = state * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state >> np.uint64(33)).astype(np.float64) + 1.0
        target = ((place[moving] + 1) * (2.0 ** 31 / draw)).astype(np.int64)
        stays = target < shards
        moving, state, target = moving[stays], state[stays], target[stays]
    return place


def shard_of(key: str | Column, shards: int) -> Column:
    """The shard of a key column; any type that Spark can hash."""

    @pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(), shards)).astype("int32")

    return jump(F.xxhash64(key))


def assign_shards(rows: DataFrame, key: str = "doc_id", shards: int = SHARDS) -> DataFrame:
    """Adds ``shard``, ``slot`` (0, 1, 2... within the shard, by key) and ``grown_shard``.

    ``grown_shard`` is the shard once one more is appended.  Slots come from one
    range-partitioned sort, so a shard's rows never meet in one task.  Pass
    only the columns that are needed: every row is sorted with all of them.
    """
    shared_dir(rows.sparkSession)
    placed = rows.withColumns({"shard": shard_of(key, shards), "grown_shard": shard_of(key, shards + 1)})
    numbered = sequence_number(placed, ["shard", key], "slot")
    first = numbered.groupBy("shard").agg(F.min("slot").alias("_first"))
    # One row per shard.
    return numbered.join(F.broadcast(first), "shard").withColumn("slot", F.col("slot") - F.col("_first")).drop("_first")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard, slot, size and checksum of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    content = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(content) + 1).cast("long").alias("size"),
                       F.crc32(content).alias("text_crc32"))
    return assign_shards(rows).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
