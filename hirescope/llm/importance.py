"""Selection of documents that resemble good ones, by importance resampling.

Two generative models over hashed n-grams are counted: one on labelled good
documents (the target), one on the whole corpus.  A document's weight is the
logarithm of how much likelier the target model makes its least likely passage,
per n-gram.  A few insults in a long text lower it as much as a text that is
junk throughout, where a mean over the text would hide them.  The sample is
drawn without replacement by Gumbel top-k: each weight gets Gumbel noise, seeded
by the document's id, and the k largest are kept.

How many are kept follows from the labels: k is the number of documents above
the cutoff that best parts good documents, held out of the target model, from
those labelled bad or toxic.  Ordinary documents therefore stay, whatever share
of the corpus they make up.

Defined results for odd input: a text shorter than a passage is filled up with
even odds, so a null or empty one has weight 0; rows that repeat an id share its
noise; a document with contradicting labels counts as bad; without bad labels
nothing tells a bad passage from a rare one, so whole texts are weighed and the
cutoff lies far below the held-out good documents; without good labels every
weight is 0 and everything is kept; an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

from hirescope.llm.text_buffers import byte_slices
from hirescope.operators.sampling import sequence_number
from hirescope.session import shared_dir

GRAM = 4
BUCKETS = 1 << 16
#: At most so many labelled good documents make the target model and its held-out part, and so many bad ones the cutoff.
TARGET_SAMPLE = 20_000
#: Weights are fixed-point numbers, so sums do not depend on the order of addition.
UNIT = 1 << 20
#: N-grams of even odds that are added to texts weighed as a whole, so that very short ones are not judged by chance.
PRIOR = 50
#: N-grams of a passage.
PASSAGE = 12
#: Losing a share of the good documents is as bad as keeping so many times that share of the bad ones.
LOSS = 5
#: N-grams that a document's weight counts for against the noise.
SCALE = 200.0


def gram_buckets(content: np.ndarray) -> np.ndarray:
    """The bucket of the n-gram that starts at each byte (the last few have none)."""
    count = max(0, len(content) - GRAM + 1)
    mixed = np.zeros(count, np.uint32)
    for i in range(GRAM):
        mixed = mixed * np.uint32(0x9E3779B1) + content[i:i + count]
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x85EBCA6B)
    return mixed >> np.uint32(16)


def gram_sums(values: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum over each text of the values at its n-grams, and their number."""
    totals = np.concatenate([[0], np.cumsum(values)])
    count = np.maximum(0, np.diff(borders) - GRAM + 1)
    first = np.minimum(borders[:-1], len(totals) - 1)
    return totals[np.minimum(first + count, len(totals) - 1)] - totals[first], count


def lowest_passages(values: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """The smallest sum over ``PASSAGE`` neighbouring n-grams of each text; over all of them if it has fewer."""
    lowest, count = gram_sums(values, borders)
    long = count >= PASSAGE
    if long.any():
        totals = np.concatenate([[0], np.cumsum(values)])
        sums = np.append(totals[PASSAGE:] - totals[:-PASSAGE], 0)
        # Every other segment holds the passages inside a text, those between hold the ones that cross a border.
        first = borders[:-1][long]
        segments = np.column_stack([first, first + count[long] - PASSAGE + 1]).reshape(-1)
        lowest[long] = np.minimum.reduceat(sums, segments)[::2]
    return lowest


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (bucket, corpus, target) with the n-gram counts of a partition of (text, part)."""
    corpus, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        fit = batch.column("part").fill_null(-1).to_numpy(zero_copy_only=False) == 0
        for row, content, borders in byte_slices(batch.column("text")):
            buckets = gram_buckets(content)
            change = np.zeros((2, len(buckets) + 1), np.int32)  # +1 and -1 where a text's n-grams begin and end
            ends = np.maximum(borders[:-1], borders[1:] - GRAM + 1)
            for kind, chosen in enumerate((np.ones(len(ends), bool), fit[row:row + len(ends)])):
                np.add.at(change[kind], np.minimum(borders[:-1][chosen], len(buckets)), 1)
                np.add.at(change[kind], np.minimum(ends[chosen], len(buckets)), -1)
            inside = np.cumsum(change[:, :-1], axis=1) > 0
            corpus += np.bincount(buckets[inside[0]], minlength=BUCKETS)
            target += np.bincount(buckets[inside[1]], minlength=BUCKETS)
    used = np.flatnonzero(corpus)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(corpus[used]), pa.array(target[used])],
                                     names=["bucket", "corpus", "target"])


def with_target_part(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text, part): part is 0 for target documents, 1 for held-out good ones, 2 for bad or toxic ones, null for all others."""
    known = labels.where("quality is not null or toxic = 1").groupBy("doc_id").agg(
        F.max(F.expr("coalesce(quality = 0, false) or coalesce(toxic = 1, false)")).alias("bad"))
    mixed = F.xxhash64("doc_id", F.lit(17))
    good = known.where("not bad").orderBy(mixed).limit(TARGET_SAMPLE).select(
        "doc_id", F.when(F.pmod(mixed, F.lit(5)) == 0, 1).otherwise(0).alias("part"))
    bad = known.where("bad").orderBy(mixed).limit(TARGET_SAMPLE).select("doc_id", F.lit(2).alias("part"))
    return docs.select("doc_id", "text").join(F.broadcast(good.unionByName(bad)), "doc_id", "left")  # 2 * TARGET_SAMPLE rows at most


def fit_weights(marked: DataFrame) -> np.ndarray:
    """Fixed-point log odds of each bucket: target model against corpus model."""
    counts = marked.select("text", "part").mapInArrow(count_grams, "bucket long, corpus long, target long")
    corpus, target = np.ones(BUCKETS), np.ones(BUCKETS)
    for bucket, c, t in counts.groupBy("bucket").agg(F.sum("corpus"), F.sum("target")).collect():  # BUCKETS rows at most
        corpus[bucket] += c
        target[bucket] += t
    if target.sum() == BUCKETS:
        return np.zeros(BUCKETS, np.int64)
    return np.rint(UNIT * (np.log(target / target.sum()) - np.log(corpus / corpus.sum()))).astype(np.int64)


def log_weight(text: str | Column, weights: np.ndarray, whole: bool) -> Column:
    """The log weight per n-gram of a text's least likely passage, or of the whole text."""

    @arrow_udf(DoubleType())
    def weigh(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        for row, content, borders in byte_slices(texts):
            values = weights[gram_buckets(content)]
            if whole:
                total, count = gram_sums(values, borders)
                out[row:row + len(total)] = total / UNIT / (count + PRIOR)
            else:
                out[row:row + len(borders) - 1] = lowest_passages(values, borders) / UNIT / PASSAGE
        return pa.array(out)

    return weigh(text)


def noisy(weight: str, key: str = "doc_id", seed: int = 0) -> Column:
    """The weight with Gumbel noise that depends on key and seed alone."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) + 0.5) / float(1 << 53)
    return F.col(weight) * SCALE - F.log(-F.log(uniform))


def cutoff(good: np.ndarray, bad: np.ndarray) -> float:
    """The weight from which documents count as good, by labelled ones that the target model has not seen."""
    if not len(good):
        return min(0.0, *bad) if len(bad) else 0.0
    if not len(bad):
        low, middle = np.quantile(good, [0.05, 0.5])
        return min(0.0, middle - 4 * (middle - low))
    good, bad = np.sort(good), np.sort(bad)
    lost = np.arange(len(good)) / len(good)
    kept = 1 - np.searchsorted(bad, good) / len(bad)
    return min(0.0, good[np.argmin(LOSS * lost + kept)])


def draw(docs: DataFrame, labels: DataFrame, seed: int = 0) -> tuple[DataFrame, Column, tuple]:
    """The drawn (doc_id, log_weight, score), the log weight of column ``text``, and the last drawn (score, doc_id).

    Rows of a few numbers are sorted, never texts.
    """
    shared_dir(docs.sparkSession)
    marked = with_target_part(docs, labels)
    weight = log_weight("text", fit_weights(marked), whole=not labels.where("quality = 0 or toxic = 1").limit(1).count())
    scored = marked.select("doc_id", "part", weight.alias("log_weight")).withColumn(
        "score", noisy("log_weight", seed=seed)).checkpoint(eager=True)
    # One row for each labelled document of the samples.
    judged = scored.where("part > 0").groupBy("doc_id", "part").agg(F.min("log_weight").alias("log_weight")).toPandas()
    fence = cutoff(*(judged.log_weight[judged.part == part].to_numpy() for part in (1, 2)))
    size = scored.where(F.col("log_weight") >= fence).count()
    ranked = sequence_number(scored.drop("part"), [F.col("score").desc(), "doc_id"], "_rank")
    last = ranked.where(F.col("_rank") == size).select("score", "doc_id").first()
    return ranked.where(F.col("_rank") <= size).drop("_rank"), weight, last


def resample(docs: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """The drawn documents with their own columns.

    Texts are weighed again against the last drawn score, which is cheaper than
    shuffling them to join the drawn ids.
    """
    _, weight, last = draw(docs, labels, seed)
    if last is None:
        return docs.where(F.lit(False))
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", weight.alias("log_weight"))
    score = noisy("log_weight", seed=seed)
    tied = F.lit(True) if last.doc_id is None else F.col("doc_id").isNull() | (F.col("doc_id") <= last.doc_id)
    return rows.where((score > last.score) | ((score == last.score) & tied)).select("doc.*")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents drawn from the whole table, with their log weights."""
    return draw(*(spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels")))[0]
