import os

import pytest

pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_the_columns_and_the_good_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet").toPandas().set_index("doc_id")
    good, bad = (set(labels.index[x]) for x in ((labels.quality == 1) & (labels.toxic == 0), labels.quality == 0))
    for name, stage in pipeline.STAGES[:-1]:
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        out = stage(spark, docs, tables).checkpoint()
        after = {r.doc_id for r in out.select("doc_id").collect()}
        assert out.schema == docs.schema and after <= before
        if "quality" in name:
            assert len(after & good) > 0.95 * len(before & good)
        docs = out
    assert not after & bad or len(after & bad) < 0.2 * len(bad)
    assert docs.where("text rlike '[a-z]@[a-z]+[.]example'").count() == 0
    packed = pipeline.run(spark, tables)
    assert {r.doc_id for r in packed.selectExpr("explode(pieces.doc_id) as doc_id").distinct().collect()} == after
    assert packed.where("length(ids) = 0 or length(ids) <> 4 * aggregate(pieces.length, 0L, (a, n) -> a + n)").count() == 0
