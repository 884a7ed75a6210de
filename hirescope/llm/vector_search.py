"""Nearest vectors by inner product, with partitions learned from a neighbour graph.

A bounded sample of vectors gives a graph of nearest neighbours.  The graph is
cut into balanced partitions that keep neighbours together, and a small
classifier learns where the neighbours of a vector lie.  The classifier then
places every row of the table in its most probable partition, and sends each
query to several, whose rows are compared exactly.

Comparison runs in blocks of bounded size: a partition of any size, or a vector
with any number of copies, is spread over as many tasks as it needs.

Defined results for odd input: vectors that are null, empty, zero, or hold null
or non-finite components take no part; equal scores are ordered by id; a query
gets all candidates if there are fewer than asked for; an empty table gives an
empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType

from hirescope.session import shared_dir

NEAREST = 20
#: At most so many vectors, chosen by a hash of their id, are brought to the driver to fit the index.
FIT_SAMPLE = 10_000
#: A power of two.
PARTITIONS = 32
#: Queries visit as many partitions as hold this share of the sample's nearest neighbours.
RECALL = 0.95
GRAPH_NEIGHBOURS = 16
BLOCK = 4096
QUERY_BLOCK = 1024


def neighbour_graph(vectors: np.ndarray, count: int) -> np.ndarray:
    """The numbers of each vector's nearest others."""
    count = min(count, len(vectors) - 1)
    out = []
    for start in range(0, len(vectors), 100):  # in small blocks, as this runs on the driver
        scores = vectors[start:start + 100] @ vectors.T
        scores[np.arange(len(scores)), start + np.arange(len(scores))] = -np.inf
        out.append(np.argpartition(-scores, count - 1, axis=1)[:, :count].astype(np.int32))
    return np.concatenate(out)


def balanced_partitions(vectors: np.ndarray, graph: np.ndarray, parts: int) -> np.ndarray:
    """A partition number per vector: sizes stay within a tenth of each other and few edges are cut.

    Starts from median splits along principal directions; then vectors move to where
    most of their neighbours are, strongest wishes first, while there is room.
    """
    part = np.zeros(len(vectors), np.int64)
    cells = 1
    while cells < parts:
        halves = np.zeros_like(part)
        for p in range(cells):
            own = np.flatnonzero(part == p)
            spread = vectors[own] - vectors[own].mean(axis=0)
            along = spread @ np.linalg.eigh(spread.T @ spread)[1][:, -1]
            halves[own] = np.argsort(np.argsort(along)) >= len(own) / 2
        part, cells = 2 * part + halves, 2 * cells
    room = int(np.ceil(1.05 * len(vectors) / parts))
    for _ in range(20):
        wish = votes(part, graph, parts)
        wish[np.arange(len(part)), part] += 0.5
        moved, size = np.full(len(part), -1), np.zeros(parts, np.int64)
        order = np.argsort(-wish, axis=1, kind="stable")
        for choice in range(parts):
            asking = np.flatnonzero(moved < 0)
            target = order[asking, choice]
            asking, target = (x[np.argsort(-wish[asking, target], kind="stable")] for x in (asking, target))
            for p in range(parts):
                taken = asking[target == p][:room - size[p]]
                moved[taken] = p
                size[p] += len(taken)
        if (moved == part).all():
            break
        part = moved
    return part


def votes(part: np.ndarray, graph: np.ndarray, parts: int) -> np.ndarray:
    """How many neighbours each vector has in each partition."""
    out = np.zeros((len(part), parts))
    for column in graph.T:
        out[np.arange(len(part)), part[column]] += 1
    return out


class Router:
    """A linear softmax classifier from vectors to the partitions of their neighbours."""

    def __init__(self, vectors: np.ndarray, targets: np.ndarray, steps: int = 150):
        self.middle, self.scale = vectors.mean(axis=0), vectors.std() + 1e-12
        x = self.inputs(vectors)
        self.weights = np.zeros((x.shape[1], targets.shape[1]))
        mean, square = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for step in range(1, steps + 1):
            gradient = x.T @ (self.softmax(x) - targets) / len(x) + 1e-5 * self.weights
            mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
            self.weights -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)

    def inputs(self, vectors: np.ndarray) -> np.ndarray:
        return np.hstack([(vectors - self.middle) / self.scale, np.ones((len(vectors), 1))])

    def softmax(self, x: np.ndarray) -> np.ndarray:
        logits = x @ self.weights
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Partitions of each vector, most probable first."""
        return np.argsort(-self.inputs(vectors) @ self.weights, axis=1, kind="stable")

    def probes_for(self, recall: float, vectors: np.ndarray, graph: np.ndarray) -> int:
        """How many partitions each vector must visit to meet this share of its neighbours."""
        ranked = self.ranked(vectors)
        place = np.argsort(ranked, axis=1)  # of each partition, for each vector
        needed = np.take_along_axis(place, ranked[:, 0][graph], axis=1)
        return int(np.quantile(needed, recall, method="higher")) + 1


def fit_router(sample: np.ndarray) -> tuple[Router | None, int]:
    """The router for a sample of vectors and the partitions to probe; no router if the sample is too small to be cut."""
    sample = np.unique(sample, axis=0)
    if len(sample) < 8 * PARTITIONS:
        return None, 1
    graph = neighbour_graph(sample, GRAPH_NEIGHBOURS)
    part = balanced_partitions(sample, graph, PARTITIONS)
    own = np.zeros((len(part), PARTITIONS))
    own[np.arange(len(part)), part] = 1
    router = Router(sample, (votes(part, graph, PARTITIONS) / graph.shape[1] + own) / 2)
    return router, router.probes_for(RECALL, sample, graph)


def matrix(lists: pa.Array) -> np.ndarray:
    """A list column without nulls as a matrix of doubles."""
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(lists), -1) if len(lists) else np.zeros((0, 0))


def usable(vector: str) -> Column:
    """Whether all components are finite numbers and not all are zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists(vector, lambda x: x != 0)


def routed(router: Router | None, vector: Column) -> Column:
    """All partitions, most probable first; one partition if there is no router."""

    @arrow_udf(ArrayType(IntegerType()))
    def ranks(vectors: pa.Array) -> pa.Array:
        if router is None or not len(vectors):
            return pa.array([[0]] * len(vectors), pa.list_(pa.int32()))
        return pa.array(list(router.ranked(matrix(vectors)).astype(np.int32)), pa.list_(pa.int32()))

    return ranks(vector)


def pair_scores(q: np.ndarray, x: np.ndarray, asks: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Inner products of rows of ``q`` and of ``x``, given by their numbers; a pair that comes repeatedly is computed once.

    Products are added in component order, so equal vectors get equal scores in any block.
    """
    pairs, pair = np.unique(asks * len(x) + row, return_inverse=True)
    asks, row = np.divmod(pairs, len(x))
    scores = np.zeros(len(pairs))
    for a, b in zip(q.T, x.T):
        scores += a[asks] * b[row]
    return scores[pair]


def may_be_nearest(q: np.ndarray, x: np.ndarray, rough: np.ndarray) -> np.ndarray:
    """Where ``rough``, the scores from a matrix product, leaves open whether a row is one of the ``NEAREST``.

    Its rounding depends on the shape of the block, so a row stays if it is as good as the
    last of the nearest within the rounding of both.
    """
    if rough.shape[1] <= NEAREST:
        return np.ones_like(rough, bool)
    last = np.partition(rough, -NEAREST, axis=1)[:, -NEAREST]
    largest = q.shape[1] * np.abs(q).max() * np.abs(x).max()
    rounding = 2 * q.shape[1] * np.finfo(float).eps * largest + np.finfo(float).tiny
    return ~(rough < (last - 2 * rounding)[:, None])


def block_nearest(queries: pa.Table, rows: pa.Table) -> pa.Table:
    """The nearest of a block of rows for each of a block of queries."""
    names = ["query_id", "vec_id", "score"]
    found = [pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names=names)]
    if not queries.num_rows or not rows.num_rows:
        return found[0]
    rows = rows.sort_by("vec_id")
    q, x = (matrix(t["vector"].combine_chunks()) for t in (queries, rows))
    q_ids, x_ids = queries["query_id"].to_numpy(), rows["vec_id"].to_numpy()
    kinds, kind = np.unique(x, axis=0, return_inverse=True)  # copies of a vector are compared once
    for start in range(0, len(q), 100):  # in small blocks, so that their scores take little memory
        some, ids = q[start:start + 100], q_ids[start:start + 100]
        others = ids[:, None] != x_ids
        rough = np.where(others, (some @ kinds.T)[:, kind], -np.inf)
        asks, row = np.nonzero(others & may_be_nearest(some, kinds, rough))
        scores = pair_scores(some, kinds, asks, kind[row])
        order = np.lexsort((row, -scores, asks))
        rank = np.arange(len(asks)) - np.searchsorted(asks, asks)  # pairs are in order of their query before and after
        best = order[(rank < NEAREST) & (scores[order] > -np.inf)]
        found.append(pa.table([ids[asks[best]], x_ids[row[best]], scores[best]], names=names))
    return pa.concat_tables(found)


def nearest_vectors(vectors: DataFrame, queries: Column, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``NEAREST`` other rows for each row that meets the condition ``queries``.

    Returns query_id, rank (from 1), vec_id and score, the inner product in double precision.
    """
    shared_dir(vectors.sparkSession)
    rows = vectors.where(usable(vector)).select(
        F.col(key).alias("vec_id"), F.col(vector).alias("vector"), queries.alias("asks"))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_SAMPLE).select("vector").toArrow()
    router, probes = fit_router(matrix(sample["vector"].combine_chunks())) if sample.num_rows else (None, 1)
    placed = rows.withColumn("parts", routed(router, F.col("vector"))).checkpoint(eager=True)

    # One row per partition.
    sizes = {r.part: (r.n, r.q or 0) for r in placed.groupBy(F.get("parts", F.lit(0)).alias("part")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("q")).collect()}
    total = sum(q for _, q in sizes.values())
    blocks = F.array(*[F.lit(-(-sizes.get(p, (0, 0))[0] // BLOCK)) for p in range(PARTITIONS)])
    counts = F.array(*[F.lit(sizes.get(p, (0, 0))[0]) for p in range(PARTITIONS)])
    query_blocks = max(1, -(-total // QUERY_BLOCK))

    mixed = F.xxhash64("vec_id")
    stored = placed.withColumn("part", F.get("parts", F.lit(0))).select(
        "vec_id", "vector", "part", F.pmod(mixed, F.get(blocks, "part")).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"))
    # A query goes on past its probes until it has met enough rows.
    met = F.transform("parts", lambda p, i: F.struct(
        p.alias("part"), F.aggregate(F.slice("parts", 1, i), F.lit(0).cast("long"), lambda a, b: a + F.get(counts, b)).alias("before"),
        i.alias("probe")))
    asking = placed.where("asks").select(
        F.col("vec_id").alias("query_id"), "vector", F.pmod(mixed, F.lit(query_blocks)).cast("int").alias("query_block"),
        F.explode(F.filter(met, lambda m: (m.probe < probes) | (m.before <= NEAREST))).alias("m"))
    asking = asking.where(F.get(blocks, "m.part") > 0).select(
        "query_id", "vector", "query_block", F.col("m.part").alias("part"),
        F.explode(F.sequence(F.lit(0), F.get(blocks, "m.part") - 1)).alias("block"))

    near = asking.groupBy("part", "block", "query_block").cogroup(stored.groupBy("part", "block", "query_block")).applyInArrow(
        block_nearest, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= NEAREST).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth id, searched in the whole embeddings table."""
    return nearest_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
