import os

import numpy as np
import pyarrow as pa

from hirescope.llm.importance import PASSAGE, gram_buckets, gram_sums, lowest_passages, resample, resampled_documents
from hirescope.llm.text_buffers import byte_slices


def test_sums_equal_a_loop_over_texts():
    texts = [None, "", "abc", "abcd", "é" * 9, "x" * 1000, "abcdefg", None]
    values = np.random.default_rng(1).integers(-99, 99, 1 << 16)
    for most in (1, 20, 10**6):
        seen = 0
        for row, content, borders in byte_slices(pa.array(["skipped", *texts])[1:], most):
            totals, counts = gram_sums(values[gram_buckets(content)], borders)
            lowest = lowest_passages(values[gram_buckets(content)], borders)
            for text, total, count, least in zip(texts[row:], totals, counts, lowest):
                alone = gram_buckets(np.frombuffer((text or "").encode(), np.uint8))
                assert (total, count) == (values[alone].sum(), len(alone))
                assert least == min(values[alone[i:i + PASSAGE]].sum() for i in range(max(1, len(alone) - PASSAGE + 1)))
                seen += 1
        assert seen == len(texts)


def test_labelled_documents_are_told_apart(spark, data_root):
    """Good documents stay, most bad ones go; the labels of a fifth of them were never seen."""
    tables = os.path.join(data_root, "sf0.1")
    drawn = resampled_documents(spark, tables).select("doc_id").toPandas().doc_id
    labels = spark.read.parquet(f"{tables}/labels.parquet").toPandas()
    kept = labels.doc_id.isin(drawn)
    assert kept[(labels.quality == 1) & (labels.toxic == 0)].mean() > 0.98
    assert kept[labels.quality == 0].mean() < 0.35
    assert kept[(labels.quality == 1) & (labels.toxic == 1)].mean() < 0.4  # a quarter of them hold no toxic word


def test_resample_keeps_columns_and_odd_rows(spark):
    rows = [(i, f"plain words of text number {i} " * 3, 1) for i in range(200)]
    rows += [(i, "#$%& " * 30, 2) for i in range(200, 220)] + [(None, None, 3), (5, "", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, 1, None) for i in range(0, 200, 2)], "doc_id long, quality int, toxic int")
    out = resample(docs, labels)
    assert out.columns == docs.columns
    counts = {r.score: r["count"] for r in out.groupBy("score").count().collect()}
    assert counts[1] == 200 and counts[3] == 2 and 2 not in counts
    assert resample(docs.where("false"), labels).count() == 0
    assert resample(docs, labels.where("false")).count() == len(rows)
