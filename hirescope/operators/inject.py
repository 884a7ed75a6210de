"""Defect injection: plant known faults in a copy of a table so quality rules can be shown to catch them.

Every choice comes from a hash of the row key and a seed, so a run repeats
exactly under any partitioning.  Exact-count choices use ``hash_rank``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.expressions import unit_hash
from hirescope.operators.sampling import hash_rank, key_hash, sequence_number


def _round_count(rate: float, n: int) -> int:
    """round(rate * n), halves away from zero."""
    from decimal import ROUND_HALF_UP, Decimal

    return int((Decimal(str(rate)) * n).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def inject_nulls(df: DataFrame, column: str, rate: float, seed: int = 0, key: str = "id") -> DataFrame:
    """Blank ``column`` on rows chosen independently with probability ``rate``."""
    chosen = unit_hash(key, seed=seed) < F.lit(rate)
    dtype = dict(df.dtypes)[column]
    return df.withColumn(column, F.when(chosen, F.lit(None).cast(dtype)).otherwise(F.col(column)))


def _digit(seed_hash) -> F.Column:
    return F.pmod(seed_hash, F.lit(10)).cast("string")


def near_duplicate_email(email: str, h) -> F.Column:
    """One of four small alterations picked by ``h``: drop the first dot of the local part, add a
    leading space, change letter case, or insert a digit before the '@'.  An alteration that would
    leave the value unchanged falls back to the digit."""
    e = F.col(email)
    local = F.substring_index(e, "@", 1)
    has_at = F.instr(e, "@") > 0
    rest = F.when(has_at, F.concat(F.lit("@"), F.expr(f"substr({email}, instr({email}, '@') + 1)"))).otherwise(F.lit(""))
    dot = F.instr(local, ".")
    no_dot = F.concat(F.expr(f"substr(substring_index({email}, '@', 1), 1, instr(substring_index({email}, '@', 1), '.') - 1)"),
                      F.expr(f"substr(substring_index({email}, '@', 1), instr(substring_index({email}, '@', 1), '.') + 1)"),
                      rest)
    recased = F.when(e != F.upper(e), F.upper(e)).otherwise(F.lower(e))
    digit = F.concat(local, _digit(F.shiftright(h, 8)), rest)
    kind = F.pmod(h, F.lit(4))
    return (
        F.when((kind == 0) & (dot > 0), no_dot)
        .when(kind == 1, F.concat(F.lit(" "), e))
        .when((kind == 2) & (recased != e), recased)
        .otherwise(digit)
    )


def inject_near_duplicates(cands: DataFrame, rate: float = 0.02, seed: int = 0) -> DataFrame:
    """All candidates plus round(rate*n) copies of distinct chosen rows with new ids and an altered email."""
    n = cands.count()
    k = _round_count(rate, n)
    max_id = cands.agg(F.max("id")).first()[0] or 0
    chosen = hash_rank(cands, "id", seed, limit=k)
    h = key_hash(["id"], seed + 1)
    copies = chosen.withColumn("email", near_duplicate_email("email", h)).withColumn(
        "id", F.lit(max_id).cast("long") + F.col("_rank")).drop("_rank")
    return cands.unionByName(copies.select(*cands.columns))


def inject_backdating(stages: DataFrame, apps: DataFrame, rate: float = 0.005, seed: int = 0) -> DataFrame:
    """Every stage row once; round(rate*n) rows with an existing application enter 1-30 days before it."""
    n = stages.count()
    k = _round_count(rate, n)
    applied = apps.groupBy(F.col("id").alias("application_id")).agg(F.min("applied_at").alias("_applied"))
    eligible = stages.select("id", "application_id").join(applied, "application_id")
    chosen = hash_rank(eligible, "id", seed, limit=k)
    days = F.pmod(key_hash(["id"], seed + 1), F.lit(30)) + F.lit(1)
    moved = chosen.select("id", F.timestamp_add("DAY", -days, F.col("_applied")).alias("_moved"))
    out = stages.join(moved, "id", "left").withColumn("entered_at", F.coalesce("_moved", "entered_at"))
    return out.select(*stages.columns)


def inject_reordering(stages: DataFrame, rate: float = 0.01, seed: int = 0) -> DataFrame:
    """Rotate stored stage positions within round(rate*m) of the m applications with two or more rows."""
    multi = stages.groupBy("application_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    m = multi.count()
    k = _round_count(rate, m)
    chosen = hash_rank(multi.select("application_id"), "application_id", seed, limit=k).select("application_id")
    picked = stages.join(chosen, "application_id", "left_semi")
    # Each row takes the position of the next row of its application (by position, then id) and the
    # last row takes the first one's. Numbering the picked rows globally and joining each to its
    # successor does this without gathering an application's rows in one window partition.
    seq = sequence_number(picked.select("id", "application_id", "stage_order"),
                          ["application_id", "stage_order", "id"], "_s")
    successor = seq.select((F.col("_s") - 1).alias("_s"), F.col("application_id").alias("_next_app"),
                           F.col("stage_order").alias("_next_order"))
    first = seq.groupBy("application_id").agg(F.min_by("stage_order", "_s").alias("_first_order"))
    rotated = seq.join(successor, "_s", "left").join(first, "application_id").select(
        "id", F.when(F.col("_next_app") == F.col("application_id"), F.col("_next_order"))
        .otherwise(F.col("_first_order")).alias("_new"))
    out = stages.join(rotated, "id", "left").withColumn("stage_order", F.coalesce("_new", "stage_order"))
    return out.select(*stages.columns)


def inject_orphans(offers: DataFrame, pool: DataFrame, apps: DataFrame, rate: float = 0.003, seed: int = 0) -> DataFrame:
    """All offers plus round(rate*n) sent first offers for distinct applications from ``pool``
    (applications that never reached the offer stage), at most one per application."""
    n = offers.count()
    k = _round_count(rate, n)
    max_id = offers.agg(F.max("id")).first()[0] or 0
    candidates = pool.groupBy("application_id").agg(
        F.min("salary_range_min").alias("_lo"), F.max("salary_range_max").alias("_hi"))
    chosen = hash_rank(candidates, "application_id", seed, limit=k)
    applied = apps.groupBy(F.col("id").alias("application_id")).agg(F.min("applied_at").alias("_applied"))
    chosen = chosen.join(applied, "application_id", "left")
    days = F.pmod(key_hash(["application_id"], seed + 1), F.lit(21)) + F.lit(7)
    sent = F.timestamp_add("DAY", days, F.col("_applied"))
    salary = F.coalesce((F.col("_lo") + F.col("_hi")) / 2, F.col("_lo"), F.col("_hi"), F.lit(60000)).cast("decimal(10,2)")
    new = chosen.select(
        (F.lit(max_id).cast("long") + F.col("_rank")).alias("id"),
        "application_id",
        F.lit(1).alias("offer_version"),
        F.lit("sent").alias("status"),
        salary.alias("base_salary"),
        F.lit("USD").alias("currency"),
        sent.alias("offer_sent_at"),
        sent.alias("created_at"),
        sent.alias("updated_at"),
    )
    for name, dtype in offers.dtypes:
        if name not in new.columns:
            new = new.withColumn(name, F.lit(None).cast(dtype))
    new = new.select(*[F.col(c).cast(dict(offers.dtypes)[c]) for c in offers.columns])
    return offers.unionByName(new)
