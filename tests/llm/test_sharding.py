import zlib

import numpy as np

from hirescope.llm.sharding import assign_shards, document_shards, jump_hash


def test_appending_a_shard_moves_rows_only_into_it():
    keys = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 50_000)
    before = jump_hash(keys, 1)
    assert not before.any()
    for n in range(2, 12):
        after = jump_hash(keys, n)
        moved = after != before
        assert (after[moved] == n - 1).all()
        assert abs(moved.mean() - 1 / n) < 0.02
        before = after


def test_slots_are_gapless_and_odd_rows_have_a_place(spark, tmp_path):
    texts = [None, "", "é", "x" * 100_000] + ["copy"] * 500
    rows = [(i if i != 7 else 8, t, "a", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, slot int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = document_shards(spark, str(tmp_path)).toPandas()
    assert len(got) == len(rows)
    assert got.groupby("doc_id")["shard"].nunique().max() == 1
    for _, part in got.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    moved = got[got["shard"] != got["grown_shard"]]
    assert len(moved) and (moved.grown_shard == 8).all()
    by_id = got.drop_duplicates("doc_id").set_index("doc_id")
    for i, t in enumerate(texts[:4]):
        data = (t or "").encode()
        assert by_id.loc[i, "size"] == len(data) + 1 and by_id.loc[i, "text_crc32"] == zlib.crc32(data)


def test_null_keys_and_empty_table(spark):
    rows = spark.createDataFrame([(None,), (None,), (1,)], "doc_id long")
    assert assign_shards(rows).count() == 3
    assert assign_shards(rows.where("false")).count() == 0
