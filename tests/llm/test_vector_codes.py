from hashlib import sha256

import numpy as np
import pytest

from hirescope.llm import vector_codes as codes


def plain_nearest(values, book):
    apart = ((values[:, None, :] - book[None, :, :]) ** 2).sum(axis=2)
    return apart.argmin(axis=1), apart.min(axis=1)


def plain_codes(vectors, parts=16, entries=64, rounds=2):
    """Codes, errors and codebooks of vectors in id order, by comparing everything."""
    values = np.floor(np.array(vectors, np.float64) * 256).astype(np.int64).reshape(len(vectors), parts, -1)
    books = [values[:entries, p].copy() for p in range(parts)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            nearest, _ = plain_nearest(values[:, p], book)
            for e in set(nearest):
                mine = values[nearest == e, p]
                book[e] = mine.sum(axis=0) // len(mine)
    found = [plain_nearest(values[:, p], book) for p, book in enumerate(books)]
    return np.stack([f[0] for f in found], 1), np.sum([f[1] for f in found], 0), np.array(books)


@pytest.mark.parametrize("spread", [2, 40, 4000])
def test_trees_assign_as_comparing_everything_does(spread):
    rng = np.random.default_rng(spread)
    centres = rng.integers(-spread, spread, (12, 4))
    points = np.concatenate([centres[rng.integers(0, 12, 900)] + rng.integers(-2, 3, (900, 4)),
                             np.zeros((100, 4), np.int64)])
    book = np.concatenate([points[:30], points[:5]])  # repeated entries tie
    choice = np.full(len(points), -1)
    sums, counts = codes.assign(codes.BoxTree(points, 32), points, codes.BoxTree(book, 1), book, choice)
    nearest, _ = plain_nearest(points, book)
    assert (choice == nearest).all()
    assert (counts == np.bincount(nearest, minlength=len(book))).all()
    assert all((sums[e] == points[nearest == e].sum(axis=0)).all() for e in range(len(book)))


def test_codes_equal_plain_rounds_and_odd_rows_have_none(spark, tmp_path):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(700, 32)).astype(np.float32)
    vectors[300:340] = vectors[0]
    rows = [(i, v.tolist(), None if i % 5 == 0 else i % 3, "clash") for i, v in enumerate(vectors)]
    odd = [(-1, None, 1, ""), (-2, [float("nan")] * 32, 1, ""), (-3, [None] + [0.5] * 31, 1, ""),
           (-4, [float("inf")] * 32, 1, ""), (900, [0.5] * 31, 1, ""), (901, [], None, "")]
    schema = "vec_id long, embedding array<float>, label int, code string"
    spark.createDataFrame((rows + odd)[::-1], schema).repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = {r.vec_id: r for r in codes.embedding_codes(spark, str(tmp_path)).collect()}
    code, error, books = plain_codes(vectors)
    assert len(got) == len(vectors)
    assert {r.codebooks_sha256 for r in got.values()} == {sha256(",".join(map(str, books.ravel())).encode()).hexdigest()}
    by_label = {}
    for i, (_, _, label, _) in enumerate(rows):
        by_label[label] = by_label.get(label, 0) + error[i]
    for i, (_, _, label, _) in enumerate(rows):
        assert got[i].code == "".join(f"{c:02x}" for c in code[i])
        assert (got[i].error, got[i].label_error) == (error[i], by_label[label])


def test_few_rows_null_ids_and_no_rows(spark, tmp_path):
    schema = "vec_id long, embedding array<float>, label int"
    few = spark.createDataFrame([(None, [1.0] * 16, None), (3, [0.0] * 16, None), (3, [0.0] * 16, None)], schema)
    few.write.parquet(str(tmp_path / "few" / "embeddings.parquet"))
    got = codes.embedding_codes(spark, str(tmp_path / "few")).collect()
    assert sorted((r.code, r.error) for r in got) == [("00" * 16, 0), ("00" * 16, 0), ("02" * 16, 0)]
    few.where("false").write.parquet(str(tmp_path / "none" / "embeddings.parquet"))
    assert codes.embedding_codes(spark, str(tmp_path / "none")).count() == 0


def test_vectors_that_cannot_be_cut_or_summed_exactly_are_refused(spark):
    for vector in ([1.0] * 15, [1e30] * 16):
        rows = codes.usable_vectors(spark.createDataFrame([(1, vector)], "k long, v array<float>"), "k", "v")
        with pytest.raises(ValueError):
            codes.fit_codebooks(rows)
