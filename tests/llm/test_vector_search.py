import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hirescope.llm import vector_search
from hirescope.llm.vector_search import balanced_partitions, embedding_neighbours, nearest_vectors, neighbour_graph


def direct_nearest(ids, vectors, query, count=20):
    """(score, id) of the nearest others by comparing with all rows."""
    scores = vectors @ vectors[ids == query][0]
    order = np.lexsort([ids, -scores])
    return [(scores[i], ids[i]) for i in order if ids[i] != query][:count]


def test_partitions_are_balanced_and_keep_neighbours():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(20, 16)), 100, axis=0) + 0.3 * rng.normal(size=(2000, 16))
    graph = neighbour_graph(vectors, 10)
    part = balanced_partitions(vectors, graph, 8)
    assert np.bincount(part, minlength=8).max() <= 1.05 * 250 + 1
    assert (part[graph] == part[:, None]).mean() > 0.7


def block(name, ids, vectors):
    return pa.table({name: pa.array(ids, pa.int64()), "vector": pa.array(list(vectors), pa.list_(pa.float64()))})


@pytest.mark.parametrize("kind", ["different", "copies", "whole numbers", "repeated ids", "few rows"])
def test_blocks_are_compared_exactly(kind):
    """Scores are sums in component order, to the last bit; equal scores are ordered by id."""
    rng = np.random.default_rng(2)
    q, x = rng.normal(size=(130, 24)), rng.normal(size=(12 if kind == "few rows" else 500, 24))
    ids = rng.permutation(len(x))
    if kind == "copies":
        x[::2], q[:9] = x[0], x[0]
    elif kind == "whole numbers":
        q, x = np.round(q), np.round(x)
    elif kind == "repeated ids":
        ids = ids // 30
    expected = []
    for i, query in enumerate(q):
        scores = np.zeros(len(x))
        for a, b in zip(query, x.T):
            scores += a * b
        order = [j for j in np.lexsort([ids, -scores]) if ids[j] != i]
        expected += [(i, ids[j], scores[j]) for j in order[:20]]
    got = vector_search.block_nearest(block("query_id", range(len(q)), q), block("vec_id", ids, x))
    assert sorted(zip(*[c.to_pylist() for c in got.columns])) == sorted(expected)


def test_only_pairs_that_may_be_nearest_are_added_up(monkeypatch):
    compared = []
    pair_scores = vector_search.pair_scores
    monkeypatch.setattr(vector_search, "pair_scores", lambda q, x, asks, row: compared.append(len(asks)) or pair_scores(q, x, asks, row))
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1000, 24))
    vector_search.block_nearest(block("query_id", range(200), vectors[:200]), block("vec_id", range(1000), vectors))
    assert sum(compared) == 200 * 20


def test_recall_on_real_vectors(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    found = embedding_neighbours(spark, tables).toPandas()
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").toPandas()
    ids, vectors = rows.vec_id.to_numpy(), np.stack(rows.embedding).astype(float)
    hits, queries = 0, ids[ids % 20 == 0]
    for query in queries:
        mine = found[found.query_id == query].sort_values("rank")
        assert mine["rank"].tolist() == list(range(1, 21)) and mine.score.is_monotonic_decreasing
        hits += len({i for _, i in direct_nearest(ids, vectors, query)} & set(mine.vec_id))
    assert len(queries) == found.query_id.nunique()
    assert hits / (20 * len(queries)) > 0.9


def test_odd_vectors_and_ties(spark):
    """A few rows are compared with all others; copies are ordered by id."""
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [nan, 1.0], [inf, 1.0], [None, 1.0]]
    rows = [(i, v) for i, v in enumerate(odd)] + [(i, [1.0, 2.0]) for i in range(40, 10, -1)] + [(60, [2.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as part")
    got = nearest_vectors(vectors, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in got if r.query_id == 20] == [60, *range(11, 20), *range(21, 31)]
    assert [r.vec_id for r in got if r.query_id == 60] == list(range(11, 31))
    assert {r.query_id for r in got} == {20, 40, 60}
    assert got[0].score == pytest.approx(6.0)
    few = nearest_vectors(vectors.where("vec_id in (20, 60)"), F.lit(True)).collect()
    assert len(few) == 2
    assert nearest_vectors(vectors.where("false"), F.lit(True)).count() == 0
