"""Reproducible sampling and numbering that scale without a single-partition step.

Choices come from a hash of the row key and a seed, so they do not depend on
partitioning or row order.

``hash_rank`` numbers rows 1..n in hash order without sorting the table into
one task: a histogram over the top bits of the hash (at most 2**20 rows) gives
every bucket its starting offset, and rows are only ranked within their own
bucket.  ``sample_exact`` then keeps ranks up to n, and only the buckets that
can hold those ranks are shuffled at all.

``sequence_number`` numbers rows in any total order: a range-partitioned sort,
``monotonically_increasing_id`` within each partition, and per-partition
offsets from a count per partition.  The sorted rows are checkpointed, so both
uses of them read the same partitions, and lineage is cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.expressions import col

# 2**20 hash buckets: a million-row histogram at most (about 16 MB to broadcast), and
# about a million rows per bucket to rank for a table of 10**12 rows.
BUCKET_BITS = 20


def key_hash(keys: Sequence[str | Column], seed: int) -> Column:
    """A 64-bit hash of the key columns and a seed."""
    return F.xxhash64(F.lit(seed).cast("long"), *[col(k) for k in keys])


def hash_rank(df: DataFrame, keys: Sequence[str] | str, seed: int, limit: int | None = None) -> DataFrame:
    """Adds ``_rank``: the 1-based position of each row in (hash, key) order.

    With ``limit`` only rows with rank <= limit are returned, and only the
    buckets that can hold them are ranked.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    hashed = df.withColumn("_h", key_hash(keys, seed)).withColumn("_b", F.shiftright("_h", 64 - BUCKET_BITS))
    counts = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_bn"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_bn").over(before), F.lit(0)))
    # At most 2**BUCKET_BITS rows (and never more than the table): a fixed bound, safe to broadcast.
    ranked = hashed.join(F.broadcast(offsets.select("_b", "_off")), "_b")
    if limit is not None:
        ranked = ranked.where(F.col("_off") < F.lit(limit))
    within = Window.partitionBy("_b").orderBy("_h", *keys)
    ranked = ranked.withColumn("_rank", F.col("_off") + F.row_number().over(within))
    if limit is not None:
        ranked = ranked.where(F.col("_rank") <= F.lit(limit))
    return ranked.drop("_h", "_b", "_off")


def sample_exact(df: DataFrame, key: str | Sequence[str], n: int, seed: int = 0) -> DataFrame:
    """Exactly min(n, rows) input rows without replacement, chosen by key hash and seed."""
    return hash_rank(df, key, seed, limit=n).drop("_rank")


def sample_by_quota(df: DataFrame, group: str, quota: str, key: str, seed: int = 0, salts: int = 16) -> DataFrame:
    """Per group, min(quota, group size) rows chosen by key hash; groups without a quota give nothing.

    A hot group is first cut down within (group, salt) cells, each keeping at
    most ``quota`` rows, so the final per-group ranking sees at most
    quota x salts rows, however large the group.
    """
    h = key_hash([key], seed)
    rows = df.where(F.col(quota).isNotNull() & (F.col(quota) > 0)).withColumn("_h", h)
    rows = rows.withColumn("_salt", F.pmod(F.col("_h"), F.lit(salts)))
    cell = Window.partitionBy(group, "_salt").orderBy("_h", key)
    rows = rows.withColumn("_r", F.row_number().over(cell)).where(F.col("_r") <= F.col(quota))
    whole = Window.partitionBy(group).orderBy("_h", key)
    rows = rows.withColumn("_r", F.row_number().over(whole)).where(F.col("_r") <= F.col(quota))
    return rows.drop("_h", "_salt", "_r")


def sequence_number(df: DataFrame, order: Sequence[str | Column], name: str = "_seq") -> DataFrame:
    """Adds ``name``: consecutive 1-based numbers in the given total order (end it with a unique key)."""
    ordered = df.orderBy(*[col(c) for c in order]).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    ordered = ordered.withColumn("_pid", F.shiftright("_mid", 33))
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_pn"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sorted data: bounded by the partition count.
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_pn").over(before), F.lit(0))).select("_pid", "_off")
    out = ordered.join(F.broadcast(offsets), "_pid")
    within = F.col("_mid") - F.shiftleft(F.col("_pid"), 33)
    return out.withColumn(name, F.col("_off") + within + F.lit(1)).drop("_mid", "_pid", "_off")


def number_within(df: DataFrame, group: Sequence, order: Sequence, name: str) -> DataFrame:
    """Adds ``name``: 1-based position of each row within its group under ``order``."""
    seq = sequence_number(df, [*group, *order], "_g")
    starts = seq.groupBy(*group).agg(F.min("_g").alias("_g0"))
    return seq.join(starts, list(group)).withColumn(name, F.col("_g") - F.col("_g0") + F.lit(1)).drop("_g", "_g0")
