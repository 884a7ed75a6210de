"""Reusable query shapes, written once for any DataFrame.

Each operator is a composition of DataFrame operations that Catalyst plans:
grouping pushes a partial aggregate below every shuffle, anti and semi joins
replace "left join ... IS NULL" patterns, and quantiles rank distinct values
instead of sorting every row into one partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.expressions import col, text_key


def _cols(cs: Sequence[str | Column]) -> list[Column]:
    return [col(c) for c in cs]


def rank_quantiles(
    df: DataFrame,
    value: str | Column,
    by: Sequence[str] = (),
    probs: Mapping[str, float] | None = None,
    labels: Mapping[str, str | Column] | None = None,
    sums: Mapping[str, str | Column] | None = None,
    buckets: int | None = None,
    coarse_above: int = 1_000_000,
) -> DataFrame:
    """Count, sum and floor-rank quantiles of ``value`` per group.

    The quantile p of n sorted values is the value at 1-based rank floor(n*p),
    NULL when that rank is 0.  Rows are first reduced to (group, value, count),
    so the running-count window only ever sorts the distinct values of a group:
    a hot group with many rows but few distinct values costs no more than a
    small one.  ``labels`` are taken as the minimum per group, ``sums`` summed.

    For a continuous measure, ``buckets`` allows a coarse pass, taken when some
    group has more than ``coarse_above`` distinct values (one aggregate finds
    out): each group's range is cut into that many equal buckets, running
    counts are taken over buckets, and only the distinct values inside the
    buckets that hold a wanted rank are sorted.  The result is the same.

    Output columns: ``by``, ``n``, ``sum_value``, one per quantile, labels, sums.
    With no ``by`` there is exactly one output row, also for empty input.
    """
    probs = dict(probs or {"p25": 0.25, "median": 0.5, "p75": 0.75})
    labels = dict(labels or {})
    sums = dict(sums or {})
    by = list(by)
    v = col(value)
    per_value = (
        df.where(v.isNotNull())
        .groupBy(*by, v.alias("_v"))
        .agg(
            F.count(F.lit(1)).alias("_c"),
            *[F.min(col(c)).alias(n) for n, c in labels.items()],
            *[F.sum(col(c)).alias(n) for n, c in sums.items()],
        )
    )
    ranks = {}
    for name, p in probs.items():
        frac = Fraction(p).limit_denominator(10_000)
        ranks[name] = (frac.numerator, frac.denominator)
    if buckets is not None:
        widest = per_value.groupBy(*by).agg(F.count(F.lit(1)).alias("_d")).agg(F.max("_d")).first()[0]
        if widest is None or widest <= coarse_above:
            buckets = None

    def picks():
        out = []
        for name, (num, den) in ranks.items():
            rank = F.expr(f"(_n * {num}) div {den}")
            out.append(F.min(F.when((rank >= 1) & (F.col("_cum") >= rank), F.col("_v"))).alias(name))
        return out

    totals_aggs = [
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("n"),
        F.sum(F.col("_v") * F.col("_c")).alias("sum_value"),
        *[F.min(n).alias(n) for n in labels],
        *[F.sum(n).alias(n) for n in sums],
    ]
    if buckets is None:
        running = Window.partitionBy(*by).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        whole = Window.partitionBy(*by)
        ranked = per_value.withColumn("_cum", F.sum("_c").over(running)).withColumn("_n", F.sum("_c").over(whole))
        out = (ranked.groupBy(*by) if by else ranked.groupBy()).agg(*totals_aggs, *picks())
        return out.select(*by, "n", "sum_value", *probs, *labels, *sums)
    totals = (per_value.groupBy(*by) if by else per_value.groupBy()).agg(*totals_aggs)
    ranked = _ranked_in_buckets(per_value, by, ranks, buckets)
    chosen = (ranked.groupBy(*by) if by else ranked.groupBy()).agg(*picks())
    if by:
        return totals.join(chosen, by, "left").select(*by, "n", "sum_value", *probs, *labels, *sums)
    picked = chosen.select(F.struct(*probs).alias("_q")).scalar()
    return totals.select("n", "sum_value", *[picked.getField(name).alias(name) for name in probs], *labels, *sums)


def _ranked_in_buckets(per_value: DataFrame, by: list[str], ranks: Mapping[str, tuple[int, int]],
                       buckets: int) -> DataFrame:
    """Distinct values with their exact running count, limited to the buckets that hold a wanted rank."""
    bounds = (per_value.groupBy(*by) if by else per_value.groupBy()).agg(
        F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.sum("_c").alias("_n"))
    width = (F.col("_hi") - F.col("_lo")).cast("double") / F.lit(buckets)
    index = F.when(width > 0, F.least(F.floor((F.col("_v") - F.col("_lo")).cast("double") / width),
                                      F.lit(buckets - 1))).otherwise(F.lit(0)).cast("long")
    tagged = (per_value.join(bounds, by) if by else per_value.crossJoin(F.broadcast(bounds)))
    tagged = tagged.withColumn("_bk", index)
    per_bucket = tagged.groupBy(*by, "_bk", "_n").agg(F.sum("_c").alias("_bc"))
    running = Window.partitionBy(*by).orderBy("_bk").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_bucket = per_bucket.withColumn("_end", F.sum("_bc").over(running)).withColumn(
        "_start", F.col("_end") - F.col("_bc"))
    holds = F.lit(False)
    for num, den in ranks.values():
        rank = F.expr(f"(_n * {num}) div {den}")
        holds = holds | ((rank > F.col("_start")) & (rank <= F.col("_end")))
    wanted = per_bucket.where(holds).select(*by, "_bk", "_start")
    inside = tagged.join(wanted, [*by, "_bk"])
    within = Window.partitionBy(*by, "_bk").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return inside.withColumn("_cum", F.col("_start") + F.sum("_c").over(within)).select(*by, "_v", "_c", "_cum", "_n")


def distribution(df: DataFrame, dims: Sequence[str | Column], within: Sequence[str] = (), count_name: str = "count") -> DataFrame:
    """Row counts per ``dims`` plus ``_total``: the count of the parent group ``within`` (or of all rows).

    The window total runs over the already aggregated counts, never over raw rows.
    """
    counts = df.groupBy(*_cols(dims)).agg(F.count(F.lit(1)).alias(count_name))
    return counts.withColumn("_total", F.sum(count_name).over(Window.partitionBy(*within)))


def unmatched(df: DataFrame, other: DataFrame, on: Column | Sequence[str] | str) -> DataFrame:
    """Rows of ``df`` with no related row in ``other`` (NOT EXISTS)."""
    return df.join(other, on, "left_anti")


def matched(df: DataFrame, other: DataFrame, on: Column | Sequence[str] | str) -> DataFrame:
    """Rows of ``df`` with at least one related row in ``other`` (EXISTS), each once."""
    return df.join(other, on, "left_semi")


def duplicate_groups(df: DataFrame, keys: Mapping[str, str | Column], count_name: str, collated: bool = True) -> DataFrame:
    """Key values held by more than one row.

    With ``collated`` the keys compare under the source's text comparison and
    each output value is the group's smallest member in code-point order.
    """
    if collated:
        group = [text_key(c).alias(f"_k{i}") for i, c in enumerate(keys.values())]
        labels = [F.min(col(c)).alias(n) for n, c in keys.items()]
    else:
        group = [col(c).alias(n) for n, c in keys.items()]
        labels = []
    out = df.groupBy(*group).agg(*labels, F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)
    return out.select(*keys.keys(), count_name)


def sequence_violations(df: DataFrame, key: str, position: str, order: Sequence[str | Column], places: int = 8) -> DataFrame:
    """Distinct keys whose positions are not 1, 2, ..., n in the order given by ``order``.

    A key is in order exactly if every place from 1 on that has a successor holds one row,
    which is not after its successor.  Rows are grouped by key and block of ``places``
    places, with the first place of the next block.  So partial aggregates leave one row per
    block to shuffle, and a key with very many rows is spread over all tasks.
    """
    # Places count from 0 here; a row without a position stands before the first.
    place = F.coalesce(F.col(position).cast("long"), F.lit(0)) - 1
    block = place - F.pmod(place, F.lit(places))
    opens_next = (place == block) & (place > 0)
    names = [f"_o{i}" for i in range(len(order))]
    rows = df.select(F.col(key), place.alias("_place"), *[c.alias(n) for c, n in zip(_cols(order), names)], F.explode(
        F.when(opens_next, F.array(block - places, block)).otherwise(F.array(block))).alias("_block"))
    here = [F.col("_place") - F.col("_block") == i for i in range(places + 1)]
    # Where a place holds one row, the maximum of each column is that row's value.
    met = rows.groupBy(key, "_block").agg(
        *[F.count_if(h).alias(f"_held{i}") for i, h in enumerate(here)],
        *[F.max(F.when(h, F.col(n))).alias(f"{n}_{i}") for i, h in enumerate(here) for n in names])
    held = [F.col(f"_held{i}") for i in range(places + 1)]
    when = [F.struct(*[F.col(f"{n}_{i}") for n in names]) for i in range(places + 1)]
    wrong = F.col("_block") < 0
    for i in range(places):
        wrong = wrong | (held[i] > 1) | ((held[i + 1] > 0) & ((held[i] == 0) | (when[i] > when[i + 1])))
    return met.where(wrong).select(key).distinct()


def latest_rows(df: DataFrame, key: str, order: str) -> DataFrame:
    """Rows at each key's maximum ``order``, keeping ties.

    The maximum is a partial aggregate per key, joined back, so a hot key is
    never sorted or windowed in one task.
    """
    top = df.groupBy(key).agg(F.max(order).alias(order))
    return df.join(top, [key, order], "left_semi")


def version_pairs(df: DataFrame, key: str, version: str, a: int = 1, b: int = 2, cols: Sequence[str] = ()) -> DataFrame:
    """Every combination of a version-``a`` row and a version-``b`` row of one key, side by side.

    Columns are prefixed ``v{a}_`` and ``v{b}_``; the key is kept once.
    """
    keep = [c for c in cols if c != key]
    left = df.where(F.col(version) == a).select(key, *[F.col(c).alias(f"v{a}_{c}") for c in keep])
    right = df.where(F.col(version) == b).select(key, *[F.col(c).alias(f"v{b}_{c}") for c in keep])
    return left.join(right, key)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows under a total order (callers end ``order`` with a unique key)."""
    return df.orderBy(*order).limit(k)


def one_row(df: DataFrame) -> DataFrame:
    """Mark a DataFrame known to hold one row so joins against it are broadcast."""
    return F.broadcast(df)


def funnel(events: DataFrame, population: DataFrame, entity: str, stage: str, advanced: Column,
           by: Sequence[str] = (), total_name: str = "_total") -> DataFrame:
    """Distinct entities at each stage and those with an advancing event there, beside the population total.

    ``events`` holds (by..., entity, stage) rows; ``population`` one row per
    group of ``by`` with ``total_name`` (or one row with no ``by``).  Events are
    reduced to one row per (group, stage, entity) before counting, so no
    distinct aggregate expands rows.
    """
    by = list(by)
    visits = events.groupBy(*by, stage, entity).agg(F.max(advanced).alias("_adv"))
    counts = visits.groupBy(*by, stage).agg(
        F.count(F.lit(1)).alias("applications_at_stage"), F.count_if(F.col("_adv")).alias("applications_advanced"))
    if by:
        return counts.join(population, by)
    return counts.withColumn(total_name, population.select(total_name).scalar())


def outcome_rates(df: DataFrame, by: Sequence[str | Column], outcomes: Mapping[str, Column],
                  labels: Mapping[str, str | Column] | None = None, total: str = "total",
                  min_total: int = 0) -> DataFrame:
    """Row count and conditional counts per group, dropping groups below ``min_total`` rows.

    ``outcomes`` maps an output name to a condition; ``labels`` are taken as the
    group minimum (for groups keyed by a text key).
    """
    labels = dict(labels or {})
    out = df.groupBy(*_cols(by)).agg(
        *[F.min(col(c)).alias(n) for n, c in labels.items()],
        F.count(F.lit(1)).alias(total),
        *[F.count_if(cond).alias(n) for n, cond in outcomes.items()],
    )
    return out.where(F.col(total) >= min_total) if min_total else out


def representation_lift(df: DataFrame, dim: str, selected: Column) -> DataFrame:
    """Per value of ``dim``: rows, selected rows and both totals (``_n``, ``_h``) for shares and lift.

    Totals are window sums over the already grouped rows.
    """
    out = df.groupBy(dim).agg(F.count(F.lit(1)).alias("_rows"), F.count_if(selected).alias("_selected"))
    whole = Window.partitionBy()
    return out.withColumn("_n", F.sum("_rows").over(whole)).withColumn("_h", F.sum("_selected").over(whole))


def null_profile(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Per group: rows, and for each column its non-null (``with_<c>``) and null (``without_<c>``) counts."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        aggs += [F.count_if(F.col(c).isNotNull()).alias(f"with_{c}"), F.count_if(F.col(c).isNull()).alias(f"without_{c}")]
    return (df.groupBy(*by) if by else df.groupBy()).agg(*aggs)


def weighted_version_pairs(df: DataFrame, key: str, version: str, cols_a: Sequence[str], cols_b: Sequence[str],
                           a: int = 1, b: int = 2) -> DataFrame:
    """Version-``a`` and version-``b`` rows of one key paired, with identical rows collapsed into a weight.

    Each side is first reduced to its distinct (key, columns) with a count, so
    copies of a row never multiply the pairs; ``_w`` is the number of row pairs
    each output row stands for.  Sums of ``_w * x`` equal sums of x over all pairs.
    """
    left = df.where(F.col(version) == a).groupBy(key, *[F.col(c).alias(f"v{a}_{c}") for c in cols_a]).agg(
        F.count(F.lit(1)).alias("_wa"))
    right = df.where(F.col(version) == b).groupBy(key, *[F.col(c).alias(f"v{b}_{c}") for c in cols_b]).agg(
        F.count(F.lit(1)).alias("_wb"))
    return left.join(right, key).withColumn("_w", F.col("_wa") * F.col("_wb")).drop("_wa", "_wb")
