"""Column expressions shared by the reports, rules and profiles.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Rounding is done on integers: ``round_div`` rounds a ratio
of two integers half away from zero without passing through floating point or
a truncated decimal quotient, so results are exact however large the counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text comparison of the source database: ignores letter case, accents and
# trailing spaces; leading spaces still count.
TEXT_COLLATION = "UNICODE_CI_AI_RTRIM"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_key(c: str | Column) -> Column:
    """The value under the source's text comparison, usable as a grouping or join key."""
    return F.collate(col(c), TEXT_COLLATION)


def is_plain(c: str | Column) -> Column:
    """Whether the value has printable ASCII characters only, so that ``plain_key`` stands for it."""
    return col(c).rlike(r"\A[\x20-\x7E]*\z")


def plain_key(c: str | Column) -> Column:
    """For plain values equal exactly when ``text_key`` is, but compared as bytes, which sorts many times faster."""
    return F.lower(F.rtrim(col(c)))


def ordinal(c: str | Column, domain: Sequence[str]) -> Column:
    """1-based position of the value in an enum domain, 0 when absent, NULL for NULL."""
    return F.array_position(F.array(*[F.lit(v) for v in domain]), col(c)).cast("int")


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Complete 24-hour periods from start to end, truncated toward zero."""
    return F.timestamp_diff("DAY", col(start), col(end))


def round_div_int(num: str | Column, den: str | Column, digits: int = 0) -> Column:
    """round(num / den, digits) half away from zero, scaled by 10**digits, as an integer.

    ``num`` and ``den`` must be integral (long or scale-0 decimal).  NULL when den is 0 or NULL.
    """
    n, d = col(num), col(den)
    scale = 10 ** digits
    an = F.abs(n).cast("decimal(38,0)")
    ad = F.abs(d).cast("decimal(38,0)")
    x = (an * F.lit(2 * scale) + ad).cast("decimal(38,0)")
    y = F.when(ad == 0, F.lit(1)).otherwise(ad * F.lit(2)).cast("decimal(38,0)")
    # Exact floor(x / y): remove the remainder first, so the division has no fraction to round.
    q = ((x - F.pmod(x, y)) / y).cast("long")
    sign = (F.signum(n) * F.signum(d)).cast("long")
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("long")).otherwise(q * sign)


def round_div(num: str | Column, den: str | Column, digits: int = 1) -> Column:
    """round(num / den, digits) half away from zero as a double; NULL when den is 0."""
    return (round_div_int(num, den, digits) / F.lit(10 ** digits)).cast("double")


def pct(part: str | Column, whole: str | Column, digits: int = 1) -> Column:
    """round(100 * part / whole, digits), half away from zero; NULL when whole is 0."""
    return round_div(col(part) * F.lit(100), whole, digits)


def cents(c: str | Column) -> Column:
    """A decimal(·,2) money value as integral cents."""
    return (col(c) * F.lit(100)).cast("decimal(38,0)")


def normalized_email(c: str | Column) -> Column:
    """Local part before the first '@' without dots, trimmed, lower-cased, '@', domain after the last '@' lower-cased.

    An email without '@' uses the whole value for both parts.
    """
    e = col(c)
    local = F.lower(F.trim(F.replace(F.substring_index(e, "@", 1), F.lit("."), F.lit(""))))
    domain = F.lower(F.substring_index(e, "@", -1))
    return F.concat(local, F.lit("@"), domain)


def band(c: str | Column, edges: Sequence[float], labels: Sequence[str], null_label: str | None = None) -> Column:
    """Half-open bands by exclusive upper edge: labels[i] below edges[i], the last label otherwise."""
    v = col(c)
    expr = F.when(v.isNull(), F.lit(null_label))
    for edge, label in zip(edges, labels):
        expr = expr.when(v < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[len(edges)]))


def unit_hash(*cols: str | Column, seed: int = 0) -> Column:
    """A uniform value in [0, 1) from the given columns and a seed, independent of partitioning."""
    h = F.xxhash64(F.lit(seed).cast("long"), *[col(c) for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def zoneless(moment: dt.datetime) -> Column:
    """A constant time without zone.

    The text form is cast, because a Python datetime would first be read in the machine's own zone.
    """
    return F.lit(moment.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
