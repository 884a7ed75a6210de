"""Floor-rank quantiles and join-weighted milestone reach against brute force."""

import random

from pyspark.sql import functions as F

from hirescope.operators.core import rank_quantiles, sequence_violations
from hirescope.plans.common import milestone_reach


def brute_quantile(values, p_num, p_den):
    s = sorted(values)
    r = (len(s) * p_num) // p_den
    return s[r - 1] if r >= 1 else None


def test_floor_rank_examples(spark):
    df = spark.createDataFrame([(v,) for v in (10, 20, 30, 40, 50)], "v long")
    row = rank_quantiles(df, "v").first()
    assert (row["p25"], row["median"], row["p75"]) == (10, 20, 30)
    one = rank_quantiles(spark.createDataFrame([(7,)], "v long"), "v").first()
    assert (one["p25"], one["median"], one["p75"]) == (None, None, None)
    three = rank_quantiles(spark.createDataFrame([(1,), (2,), (3,)], "v long"), "v").first()
    assert (three["p25"], three["median"], three["p75"]) == (None, 1, 2)


def test_empty_input_gives_one_row(spark):
    row = rank_quantiles(spark.createDataFrame([], "v long"), "v").collect()
    assert len(row) == 1 and row[0]["n"] == 0 and row[0]["median"] is None


def test_grouped_quantiles_match_sorting(spark):
    rnd = random.Random(7)
    rows = [(g, rnd.randint(-5, 40)) for g in range(60) for _ in range(rnd.randint(1, 30))]
    df = spark.createDataFrame(rows, "g long, v long").repartition(5)
    got = {r["g"]: (r["n"], r["p25"], r["median"], r["p75"]) for r in rank_quantiles(df, "v", ["g"]).collect()}
    for g in range(60):
        vals = [v for gg, v in rows if gg == g]
        assert got[g] == (len(vals), brute_quantile(vals, 1, 4), brute_quantile(vals, 1, 2), brute_quantile(vals, 3, 4))


def test_milestone_weights_follow_left_join_fan_out(spark):
    apps = spark.createDataFrame([(1, "x", "hired"), (2, "x", "rejected")], "id long, source string, status string")
    stages = spark.createDataFrame([(1, "recruiter_screen"), (1, "recruiter_screen"), (1, "offer"), (2, "applied")],
                                   "application_id long, stage_name string")
    row = milestone_reach(apps, stages, ["source"]).first()
    assert row["total_applications"] == 3
    assert row["_reach_recruiter_screen"] == 1 and row["_reach_offer"] == 1
    assert row["_hired_w"] == 2


def test_sequence_violations_tie_break_by_id(spark):
    df = spark.createDataFrame(
        [(1, 1, 1, 5), (2, 1, 2, 5), (3, 2, 2, 1), (4, 2, 1, 2)], "id long, app long, pos int, t long")
    got = [r[0] for r in sequence_violations(df, "app", "pos", ["t", "id"]).collect()]
    assert got == [2]


def test_sequence_violations_match_numbering_the_rows(spark):
    rnd = random.Random(4)
    rows = [(1, p + 1, p, p) for p in range(300)]  # one long key in order
    for app in range(2, 300):
        n = rnd.randint(1, 4)
        positions = list(range(1, n + 1))
        if rnd.random() < 0.5:
            positions[rnd.randrange(n)] = rnd.choice([None, 0, 1, 2, 3, 5])
        rows += [(app, p, rnd.choice([i, i, i, 0]), i) for i, p in enumerate(positions)]
    expected = set()
    for app in {r[0] for r in rows}:
        numbered = sorted((t, i, p) for a, p, t, i in rows if a == app) if all(r[1] for r in rows if r[0] == app) else None
        if numbered is None or [p for _, _, p in numbered] != list(range(1, len(numbered) + 1)):
            expected.add(app)
    df = spark.createDataFrame(rows, "app long, pos int, t long, id long")
    got = [r[0] for r in sequence_violations(df, "app", "pos", ["t", "id"]).collect()]
    assert sorted(got) == sorted(expected) and 50 < len(got) < 298


def test_sequence_violations_of_long_and_odd_keys(spark):
    """Gaps, repeats and swaps anywhere in a key, and missing keys, positions and times, which come first."""
    rnd = random.Random(5)
    rows, expected = [], set()
    for app in [None, *range(400)]:
        own = [[p, p // 3 + 1, p] for p in range(1, rnd.randint(2, 36))]
        change = rnd.choice(["none", "gap", "repeat", "swap", "no position", "no first time", "no last time"])
        at = rnd.randrange(len(own))
        if change == "gap":
            own[at][0] = len(own) + 1
        elif change == "repeat":
            own.append(list(own[at]))
        elif change == "swap":
            own[at][0], own[0][0] = own[0][0], own[at][0]
        elif change == "no position":
            own[at][0] = None
        elif change != "none":
            own[0 if change == "no first time" else -1][1] = None
        numbered = sorted(own, key=lambda r: (r[1] or 0, r[2]))
        if [r[0] for r in numbered] != list(range(1, len(own) + 1)):
            expected.add(app)
        rows += [(app, *r) for r in own]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "app long, pos int, t long, id long")
    got = [r[0] for r in sequence_violations(df, "app", "pos", ["t", "id"]).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and 100 < len(got) < 390
    assert sequence_violations(df.where("false"), "app", "pos", ["t", "id"]).count() == 0


def test_sequence_violations_shuffle_one_row_per_short_key(spark):
    df = spark.range(0, 4000, 1, 2).selectExpr("id div 4 as app", "int(id % 4) + 1 as pos", "id as t", "id")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan that ran can be read
    try:
        found = sequence_violations(df, "app", "pos", ["t", "id"])
        assert found.collect() == []
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    plans, shuffled = [found._jdf.queryExecution().executedPlan()], 0
    while plans:
        plan = plans.pop()
        if plan.metrics().contains("shuffleRecordsWritten"):
            shuffled += plan.metrics().apply("shuffleRecordsWritten").value()
        plans += [plan.children().apply(i) for i in range(plan.children().size())]
    assert shuffled == 1000


def test_bucketed_quantiles_match_sorting(spark):
    rnd = random.Random(9)
    rows = [(g, rnd.randint(-500, 50_000) / 100) for g in range(20) for _ in range(rnd.randint(1, 400))]
    df = spark.createDataFrame(rows, "g long, v double").repartition(4)
    def stats(df_):
        return {r["g"]: (r["n"], r["p25"], r["median"], r["p75"]) for r in df_.collect()}

    plain = stats(rank_quantiles(df, "v", ["g"]))
    coarse = stats(rank_quantiles(df, "v", ["g"], buckets=16, coarse_above=0))
    assert plain == coarse
    for g in range(20):
        vals = [v for gg, v in rows if gg == g]
        assert coarse[g][1:] == (brute_quantile(vals, 1, 4), brute_quantile(vals, 1, 2), brute_quantile(vals, 3, 4))
    one = rank_quantiles(df, "v", buckets=8, coarse_above=0).first()
    vals = [v for _, v in rows]
    assert (one["p25"], one["median"], one["p75"]) == (
        brute_quantile(vals, 1, 4), brute_quantile(vals, 1, 2), brute_quantile(vals, 3, 4))
    empty = rank_quantiles(spark.createDataFrame([], "v double"), "v", buckets=8, coarse_above=0).collect()
    assert len(empty) == 1 and empty[0]["n"] == 0 and empty[0]["median"] is None
