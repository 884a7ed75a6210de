"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are refined by Lloyd's rounds in whole numbers, so results do not
depend on the order of rows or on partitions.  Each task keeps two trees per part
position: one over its vectors' parts, with the sum and count of every node, and
one over the codebook.  Boxes around nodes bound their distances; entries that
cannot be nearest for any part in a node are dropped for all of them at once,
and a node left with one entry is assigned as a whole from its stored sum.  Only
parts that stay uncertain are compared with the remaining entries one by one.

Tasks return one sum per codebook entry, so a round shuffles a few megabytes
whatever the number of rows.

Defined results for odd input: null vectors and those with null or non-finite
components get no code, nor do vectors of another length than the one with the smallest
id; null ids come last when the first codebook is chosen, and rows of equal id are
taken by their vectors; repeated rows count each time; with fewer rows than entries
the codebook is smaller; an empty table gives no codes.  The length must be a
multiple of the number of parts, and components must be below 2**17 in size, so that
all sums stay exact; anything else raises an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from hirescope.session import run_dir

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
LIMIT = 2.0 ** 17
#: Parts that a leaf of a tree holds at most.
LEAF = 32


# Trees over boxes ------------------------------------------------------------

class BoxTree:
    """A binary tree over points, halved along the widest side; node 0 is the root.

    ``order[start[i]:end[i]]`` are the points of node i, ``low`` and ``high`` the corners
    of its box, ``sums`` the sum of its points, ``child`` the first of its two children or -1.
    """

    def __init__(self, points: np.ndarray, leaf: int):
        self.order = np.arange(len(points))
        start, end, child, low, high, sums = [0], [len(points)], [], [], [], []
        at = 0
        while at < len(start):
            first, last = start[at], end[at]
            inside = points[self.order[first:last]]
            low.append(inside.min(axis=0))
            high.append(inside.max(axis=0))
            sums.append(inside.sum(axis=0))
            if last - first <= leaf:
                child.append(-1)
            else:
                middle = (last - first) // 2
                side = int(np.argmax(high[-1] - low[-1]))
                self.order[first:last] = self.order[first:last][np.argpartition(inside[:, side], middle)]
                child.append(len(start))
                start += [first, first + middle]
                end += [first + middle, last]
            at += 1
        self.start, self.end, self.child = np.array(start), np.array(end), np.array(child)
        self.low, self.high, self.sums = np.array(low), np.array(high), np.array(sums)


def assign(points: BoxTree, values: np.ndarray, entries: BoxTree, codebook: np.ndarray,
           choice: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sum and count of the points nearest to each entry, ties to the lower entry.

    With ``choice`` the entry of each point is written there as well.
    """
    sums, counts = np.zeros_like(codebook), np.zeros(len(codebook), np.int64)
    waiting = [(0, np.zeros(1, np.int64))]
    while waiting:
        node, near = waiting.pop()
        while True:
            low, high = points.low[node], points.high[node]
            gap = np.maximum(np.maximum(entries.low[near] - high, low - entries.high[near]), 0)
            span = np.maximum(np.abs(entries.high[near] - low), np.abs(high - entries.low[near]))
            near = near[(gap * gap).sum(axis=1) <= (span * span).sum(axis=1).min()]
            inner = entries.child[near] >= 0
            if not inner.any():
                break
            below = entries.child[near[inner]]
            near = np.concatenate([near[~inner], below, below + 1])
        first, last = points.start[node], points.end[node]
        left = np.sort(entries.order[entries.start[near]])
        if len(left) == 1:
            sums[left[0]] += points.sums[node]
            counts[left[0]] += last - first
            if choice is not None:
                choice[points.order[first:last]] = left[0]
        elif points.child[node] >= 0:
            waiting += [(points.child[node], near), (points.child[node] + 1, near)]
        else:
            rows = points.order[first:last]
            apart = values[rows][:, None, :] - codebook[left][None, :, :]
            nearest = left[(apart * apart).sum(axis=2).argmin(axis=1)]
            np.add.at(sums, nearest, values[rows])
            counts += np.bincount(nearest, minlength=len(counts))
            if choice is not None:
                choice[rows] = nearest
    return sums, counts


# Rounds ----------------------------------------------------------------------

def whole_numbers(vectors: pa.Array | pd.Series) -> np.ndarray:
    """Vectors as rows of whole numbers, floor(SCALE * x)."""
    rows = np.stack(vectors.to_numpy(zero_copy_only=False) if isinstance(vectors, pa.Array) else vectors.to_numpy())
    return np.floor(rows.astype(np.float64) * SCALE).astype(np.int64)


def refine(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One round: every entry moves to the floored mean of the parts nearest to it; unused ones stay.

    ``codebooks`` has the shape (parts, entries, components of a part).
    """
    parts, size, width = codebooks.shape

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [BoxTree(book, 1) for book in codebooks]
        sums, counts = np.zeros_like(codebooks), np.zeros((parts, size), np.int64)
        for batch in batches:
            if batch.num_rows:
                values = whole_numbers(batch.column(0)).reshape(-1, parts, width)
                for p in range(parts):
                    own = np.ascontiguousarray(values[:, p])
                    got = assign(BoxTree(own, LEAF), own, trees[p], codebooks[p])
                    sums[p] += got[0]
                    counts[p] += got[1]
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "part": part.astype(np.int32), "entry": entry.astype(np.int32), "n": counts[part, entry],
            "sums": pa.array(list(sums[part, entry]), pa.list_(pa.int64()))})

    gathered = vectors.select("vector").mapInArrow(gather, "part int, entry int, n long, sums array<long>")
    totals = gathered.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(width)]).alias("sums"))
    refined = codebooks.copy()
    for row in totals.collect():  # one row per codebook entry
        refined[row.part, row.entry] = np.array(row.sums) // row.n
    return refined


def codes_of(codebooks: np.ndarray, vector: str) -> Column:
    """A struct of ``code`` (the entries' numbers) and ``error`` (summed squared distances) per vector."""
    parts, _, width = codebooks.shape

    @pandas_udf("code array<int>, error long")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        trees = [BoxTree(book, 1) for book in codebooks]
        for batch in batches:
            if not len(batch):
                yield pd.DataFrame({"code": [], "error": []})
                continue
            values = whole_numbers(batch).reshape(-1, parts, width)
            code, error = np.zeros((len(values), parts), np.int64), np.zeros(len(values), np.int64)
            for p in range(parts):
                own = np.ascontiguousarray(values[:, p])
                assign(BoxTree(own, LEAF), own, trees[p], codebooks[p], code[:, p])
                apart = own - codebooks[p][code[:, p]]
                error += (apart * apart).sum(axis=1)
            yield pd.DataFrame({"code": list(code.astype(np.int32)), "error": error})

    return encode(vector)


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """Columns ``key``, ``vector`` and ``row`` (all columns) of the rows that can have a code."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    found = rows.where(F.col(vector).isNotNull() & whole).select(
        F.struct("*").alias("row"), F.col(key).alias("key"), F.col(vector).alias("vector"))
    first = found.orderBy(F.col("key").asc_nulls_last(), "vector").select(F.size("vector").alias("n")).first()
    return found.where(F.size("vector") == (first.n if first else 0))


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (parts, entries, components) that start from the vectors with the smallest keys."""
    start = vectors.orderBy(F.col("key").asc_nulls_last(), "vector").select("vector").limit(entries).toPandas()
    if start.empty:
        return np.zeros((parts, 0, 0), np.int64)
    length = len(start["vector"][0])
    if not length or length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    if vectors.where(F.exists("vector", lambda x: F.abs(x) >= LIMIT)).limit(1).count():
        raise ValueError(f"components must be below {LIMIT:.0f} in size")
    codebooks = whole_numbers(start["vector"]).reshape(-1, parts, length // parts).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        codebooks = refine(vectors, codebooks)
    return codebooks


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every embedding, the error summed per label, and a checksum of the codebooks."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    vectors = usable_vectors(rows, "vec_id", "embedding")
    codebooks = fit_codebooks(vectors)
    folder = run_dir(spark, "vector_codes")
    coded = vectors.select("row.vec_id", "row.label", "vector")
    if codebooks.size:
        coded = coded.withColumn("coded", codes_of(codebooks, "vector"))
    else:
        coded = coded.withColumn("coded", F.lit(None).cast("struct<code:array<int>,error:bigint>"))
    digits = F.transform("coded.code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    coded.select("vec_id", "label", F.array_join(digits, "").alias("code"), "coded.error").write.parquet(
        f"{folder}/codes")
    stored = spark.read.parquet(f"{folder}/codes")
    # Written first, so that Spark knows the size of the sums when it plans the join.
    stored.groupBy("label").agg(F.sum("error").alias("label_error")).write.parquet(f"{folder}/labels")
    labels = spark.read.parquet(f"{folder}/labels")
    checksum = sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    return stored.alias("s").join(labels.alias("l"), F.col("s.label").eqNullSafe(F.col("l.label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))
