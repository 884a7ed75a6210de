"""Results that must not depend on the machine's time zone, on the size of counts, or on the length of chains."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from hirescope.functions.expressions import round_div, zoneless
from hirescope.operators.graph import min_label_components
from hirescope.sources.tables import conform


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_constant_times_ignore_the_machine_zone(spark, monkeypatch, zone):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        moment = dt.datetime(2025, 11, 1, 0, 30, 15, 250)
        assert spark.range(1).select(zoneless(moment).cast("string")).first()[0] == "2025-11-01 00:30:15.00025"
    finally:
        monkeypatch.undo()
        time.tzset()


def test_ratio_of_products_of_billions(spark):
    """A lift over a hundred billion rows: (5e9 / 1e10) / (4e10 / 1e11)."""
    counts = spark.range(1).select(*[F.lit(n).cast("decimal(19,0)").alias(c) for c, n in (
        ("selected", 5 * 10**9), ("all_selected", 10**10), ("rows", 4 * 10**10), ("all_rows", 10**11))])
    lift = round_div(F.col("selected") * F.col("all_rows"), F.col("all_selected") * F.col("rows"), 2)
    assert counts.select(lift).first()[0] == 1.25


def test_long_chain_is_one_component(spark):
    members = spark.range(3000).select(F.col("id").alias("node"), F.explode(F.array("id", F.col("id") + 1)).alias("group"))
    assert min_label_components(members).select("component").distinct().collect()[0][0] == 0


def test_new_ids_pass_the_ids_of_the_batch(spark):
    rows = spark.createDataFrame([(1, "A"), (None, "B"), (None, "C")], "id long, first_name string")
    ids = [r.id for r in conform(rows, "candidates", dt.datetime(2025, 11, 1)).collect()]
    assert sorted(ids) == [1, 2, 3]
