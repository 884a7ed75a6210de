"""Sampling, numbering and injection laws."""

from pyspark.sql import functions as F

from builders import tables, ts
from hirescope.operators import inject, sampling
from hirescope.plans import context, quality


def ids(df):
    return sorted(r[0] for r in df.select("id").collect())


def test_sample_exact_is_exact_and_partition_independent(spark):
    df = spark.range(1, 5001).withColumnRenamed("id", "id")
    a = ids(sampling.sample_exact(df, "id", 100, seed=3))
    b = ids(sampling.sample_exact(df.repartition(13).orderBy(F.rand(1)), "id", 100, seed=3))
    c = ids(sampling.sample_exact(df, "id", 100, seed=4))
    assert len(a) == 100 and len(set(a)) == 100 and a == b and a != c
    assert len(ids(sampling.sample_exact(df, "id", 10_000, seed=3))) == 5000


def test_hash_rank_is_a_permutation(spark):
    df = spark.range(1, 3001)
    ranks = sorted(r[0] for r in sampling.hash_rank(df, "id", 9).select("_rank").collect())
    assert ranks == list(range(1, 3001))


def test_sample_by_quota(spark):
    rows = [(g, i, q) for g, q, n in [(1, 2, 5), (2, 10, 3), (3, None, 4)] for i in range(g * 100, g * 100 + n)]
    df = spark.createDataFrame(rows, "g long, id long, q int")
    got = sampling.sample_by_quota(df, "g", "q", "id", seed=1, salts=4)
    counts = {r["g"]: r["count"] for r in got.groupBy("g").count().collect()}
    assert counts == {1: 2, 2: 3}


def test_sequence_number_is_consecutive(spark):
    df = spark.range(1, 2001).withColumn("k", F.col("id") % 7)
    got = sampling.sequence_number(df.repartition(5), ["k", "id"], "n").orderBy("k", "id").collect()
    assert [r["n"] for r in got] == list(range(1, 2001))


def test_injected_faults_are_caught(spark):
    t = tables(
        spark,
        reqs=[{"seniority_level": "mid"}],
        apps=[{"applied_at": ts(2024, 1, 10)} for _ in range(40)],
        stages=[{"application_id": a, "stage_order": o, "entered_at": ts(2024, 1, 10 + o)}
                for a in range(1, 41) for o in (1, 2, 3)],
    )
    back = inject.inject_backdating(t.stages, t.apps, rate=0.05, seed=1)
    assert back.count() == 120
    moved = back.join(t.stages.select("id", F.col("entered_at").alias("orig")), "id").where("entered_at != orig")
    assert moved.count() == 6
    t2 = t.__class__(t.reqs, t.cands, t.apps, back, t.offers)
    assert quality.rule_violations(t2, "dq_stage_after_application").count() == 6

    reordered = inject.inject_reordering(t.stages, rate=0.1, seed=2)
    t3 = t.__class__(t.reqs, t.cands, t.apps, reordered, t.offers)
    assert quality.rule_violations(t3, "dq_stage_chronological_within_application").count() == 4

    pool = context.applications_without_offer_stage(t)
    with_orphans = inject.inject_orphans(t.offers.unionByName(t.offers), pool, t.apps, rate=0.5, seed=3)
    assert with_orphans.count() == 0  # no offers at all: round(0.5 * 0) new rows


def test_inject_nulls_rate(spark):
    df = spark.range(1, 20001).withColumn("department", F.lit("Eng"))
    blanked = inject.inject_nulls(df, "department", 0.01, seed=5).where(F.col("department").isNull()).count()
    assert abs(blanked - 200) <= 4 * 200 ** 0.5 + 1


def test_near_duplicates(spark):
    t = tables(spark, cands=[{"email": f"first.last.{chr(97 + i % 26)}{chr(97 + i // 26)}@example.test"} for i in range(200)])
    out = inject.inject_near_duplicates(t.cands, rate=0.05, seed=1)
    assert out.count() == 210
    new = out.where(F.col("id") > 200)
    assert new.count() == 10 and new.join(t.cands.select("email"), "email", "left_semi").count() == 0


def test_injected_orphans_on_real_tables_are_caught(spark, sf_dir):
    from hirescope.schema import Tables, open_tables

    t = open_tables(spark, sf_dir)
    n = t.offers.count()
    max_id = t.offers.agg(F.max("id")).first()[0]
    pool = context.applications_without_offer_stage(t)
    out = inject.inject_orphans(t.offers, pool, t.apps, rate=0.003, seed=5)
    new = out.where(F.col("id") > max_id)
    assert out.count() == n + round(0.003 * n) and new.count() == round(0.003 * n)
    assert new.select("application_id").distinct().count() == new.count()
    assert new.where("offer_version != 1 OR status != 'sent'").count() == 0
    t2 = Tables(t.reqs, t.cands, t.apps, t.stages, out)
    caught = quality.rule_violations(t2, "dq_offers_have_offer_stage").join(new.select("id"), "id", "left_semi")
    assert caught.count() == new.count()


def test_near_duplicates_on_real_tables(spark, sf_dir):
    from hirescope.schema import open_tables

    cands = open_tables(spark, sf_dir).cands
    n, max_id = cands.count(), cands.agg(F.max("id")).first()[0]
    out = inject.inject_near_duplicates(cands, rate=0.02, seed=8)
    copies = out.where(F.col("id") > max_id)
    assert copies.count() == round(0.02 * n) and out.count() == n + copies.count()
    others = [c for c in cands.columns if c not in ("id", "email")]
    # Each copy equals exactly one original in every column but id and email, with a different email.
    paired = copies.alias("c").join(cands.alias("o"), [F.col(f"c.{c}").eqNullSafe(F.col(f"o.{c}")) for c in others])
    assert paired.where(F.col("c.email") == F.col("o.email")).count() == 0
    assert paired.select("c.id").distinct().count() == copies.count()
