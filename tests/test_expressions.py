"""Exact rounding, whole days, ordinals, text keys and email normalisation."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from hirescope.functions import expressions as X
from hirescope.schema import STAGE


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


def test_pct_rounds_half_away_from_zero_exactly(spark):
    assert one(spark, X.pct(F.lit(23), F.lit(80))) == 28.8
    assert one(spark, X.pct(F.lit(1), F.lit(16))) == 6.3
    assert one(spark, X.pct(F.lit(15), F.lit(16))) == 93.8
    assert one(spark, X.pct(F.lit(1), F.lit(0))) is None


def test_round_div_handles_signs_and_large_values(spark):
    assert one(spark, X.round_div(F.lit(-15), F.lit(10), 0)) == -2.0
    assert one(spark, X.round_div(F.lit(-14), F.lit(10), 0)) == -1.0
    assert one(spark, X.round_div(F.lit(7), F.lit(-2), 0)) == -4.0
    big = 10**15
    assert one(spark, X.round_div(F.lit(big * 3 + 1), F.lit(3), 0)) == float(big)


def test_whole_days_truncate_toward_zero(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 1)), (dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 1, 12))],
        "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(X.whole_days("a", "b")).collect()] == [0, -1]


def test_ordinal_positions_and_unknown(spark):
    assert one(spark, X.ordinal(F.lit("applied"), STAGE)) == 1
    assert one(spark, X.ordinal(F.lit("hired"), STAGE)) == 10
    assert one(spark, X.ordinal(F.lit("lunch"), STAGE)) == 0


def test_text_key_ignores_case_accents_and_trailing_spaces(spark):
    df = spark.createDataFrame([("jose@x.io",), ("JOSÉ@x.io",), ("jose@x.io  ",), (" jose@x.io",)], "e string")
    groups = df.groupBy(X.text_key("e").alias("k")).agg(F.min("e").alias("label"), F.count("*").alias("n"))
    got = sorted((r["label"], r["n"]) for r in groups.collect())
    assert got == [(" jose@x.io", 1), ("JOSÉ@x.io", 3)]


def test_normalized_email(spark):
    df = spark.createDataFrame([("a.b@x.io",), ("ab@X.IO",), ("a.b2@x.io",), ("no-at-sign",)], "e string")
    got = [r[0] for r in df.select(X.normalized_email("e")).collect()]
    assert got == ["ab@x.io", "ab@x.io", "ab2@x.io", "no-at-sign@no-at-sign"]


def test_band_edges(spark):
    df = spark.createDataFrame([(Decimal("2.0"),), (Decimal("15.0"),), (Decimal("-1.0"),), (None,)], "y decimal(4,1)")
    got = [r[0] for r in df.select(X.band("y", (2, 5, 10, 15), ("0-2", "2-5", "5-10", "10-15", "15+"))).collect()]
    assert got == ["2-5", "15+", "0-2", None]
