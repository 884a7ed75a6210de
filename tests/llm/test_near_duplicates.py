import numpy as np
import pandas as pd

from hirescope.llm.near_duplicates import (
    REGISTERS, drop_near_duplicates, near_duplicate_classes, pairs_by_rare_shingles, shingles, sketch,
)

RNG = np.random.default_rng(11)


def sentence(n):
    return [f"w{i}" for i in RNG.integers(0, 5000, n)]


def edited(words, edits):
    """A copy with some words replaced."""
    out = list(words)
    for i in RNG.choice(len(out), edits, replace=False):
        out[i] = f"new{RNG.integers(10**9)}"
    return out


def shingle_set(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def direct_classes(texts):
    """Classes by comparing all pairs."""
    sets, label = [shingle_set(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and both >= 0.8 * len(sets[i] | sets[j]):
                a, b = label[i], label[j]
                label = [min(a, b) if x in (a, b) else x for x in label]
    return label


def test_registers_estimate_probability_jaccard():
    a = {int(k): float(w) for k, w in zip(RNG.integers(1, 10**9, 300), RNG.integers(1, 5, 300))}
    b = {k: w for k, w in list(a.items())[:200]} | {int(k): 2.0 for k in RNG.integers(1, 10**9, 80)}
    keys = sorted(a) + sorted(b)
    holder = sketch(np.repeat([0, 1], [len(a), len(b)]), np.array(keys, np.uint64),
                    np.array([a[k] for k in sorted(a)] + [b[k] for k in sorted(b)]), 2)
    want = sum(1 / sum(max(a.get(x, 0) / a[k], b.get(x, 0) / b[k]) for x in a | b) for k in a.keys() & b.keys())
    assert abs((holder[0] == holder[1]).mean() - want) < 4 * (want * (1 - want) / REGISTERS) ** 0.5


def test_short_texts_have_one_shingle():
    text, _, times = shingles(np.arange(1, 9, dtype=np.uint64), np.array([0, 0, 1, 3, 8]))
    assert text.tolist() == [1, 2, 3] and times.tolist() == [1, 1, 1]


def test_classes_equal_comparison_of_all_pairs(spark):
    texts = [None, "", "", " ", "two words", "two words", "two words more"]
    for _ in range(15):
        base = sentence(int(RNG.integers(40, 300)))
        texts += [" ".join(edited(base, int(len(base) * e))) for e in (0, 0, 0.005, 0.01, 0.015, 0.02, 0.03, 0.06)]
    star = sentence(200)  # copies that resemble the original more than each other
    texts += [" ".join(star)] + [" ".join(edited(star, 3)) for _ in range(60)]
    passage = sentence(60)  # a passage that otherwise different texts share
    texts += [" ".join(sentence(50) + passage) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as class_id", "2 as doc")
    got = near_duplicate_classes(docs).toPandas().set_index("doc_id").class_id.sort_index()
    assert got.tolist() == direct_classes(texts)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(got))


def test_hot_copies_and_empty_table(spark):
    rows = [(i, "one and the same text for all of these rows") for i in range(2000)] + [(7, "one and the same text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    classes = near_duplicate_classes(docs).toPandas()
    assert len(classes) == 2000 and (classes.class_id == 0).all() and (classes.class_size == 2000).all()
    assert near_duplicate_classes(docs.where("false")).count() == 0


def test_repeated_passages_do_not_hide_a_copy(spark):
    rng, texts = np.random.default_rng(5), []
    for _ in range(40):
        words = [f"w{i}" for i in rng.integers(0, 10**6, 400)]
        texts += [" ".join(words + [f"a{i}" for i in range(40)]), " ".join(words + words[:200] * 9)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicate_classes(docs).toPandas().set_index("doc_id").class_id.sort_index()
    assert got.tolist() == direct_classes(texts) == [i - i % 2 for i in range(80)]


def test_copies_of_a_follower_are_found(spark):
    """Each group has close copies of one text, and a text that resembles one of the copies only."""
    rng, texts = np.random.default_rng(6), []
    for group in range(80):
        base = [f"g{group}w{i}" for i in range(400)]
        copies = [list(base) for _ in range(8)]
        for copy in copies:
            for i in rng.choice(400, 1):
                copy[i] = f"c{rng.integers(10**9)}"
        last = list(copies[0])
        for i in range(5, 400, 50):
            last[i] = f"l{rng.integers(10**9)}"
        texts += [" ".join(x) for x in (*copies, last)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicate_classes(docs).toPandas().set_index("doc_id").class_id.sort_index()
    assert got.tolist() == [i - i % 9 for i in range(len(texts))]


def test_one_row_of_each_class_stays_whatever_its_id(spark):
    rows = [(1, "a text that came twice"), (1, "a text that came twice"), (1, "another text under that id"),
            (None, "a text without id"), (None, "a text without id"), (None, "one more"), (3, "one more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, drop_near_duplicates(docs).collect()), key=str) == sorted({*rows} - {(None, "one more")}, key=str)


def test_texts_around_a_common_passage_are_not_compared_in_pairs(spark):
    """Texts that share a passage, just below the threshold, are few candidates; true copies among them are found."""
    rng = np.random.default_rng(8)
    passage, counts = [f"p{i}" for i in range(170)], []
    for size in (100, 200):
        words = [[*passage, *(f"u{x}" for x in rng.integers(0, 10**9, 34))] for _ in range(size)]
        words += [[*w[:-3], "a", "b", "c"] for w in words[:10]]
        sets = [sorted({hash(tuple(w[i:i + 5])) % 2**31 for i in range(len(w) - 4)}) for w in words]
        members = spark.createDataFrame([(1, i, i, len(s)) for i, s in enumerate(sets)],
                                        "band long, doc long, home long, n_shingles int")
        found = {(r.doc % size, r.leader % size) for r in pairs_by_rare_shingles(
            members, spark.createDataFrame(list(enumerate(sets)), "doc long, shingles array<int>")).collect()}
        assert {(i, i) for i in range(10)} <= found
        counts.append(len(found))
    assert counts[1] <= 2 * counts[0] + 10


def test_texts_just_outside_a_large_class_are_not_compared_with_each_member(spark):
    """Texts that resemble no member of a class are few candidates; those that resemble one member only find it."""
    def changed(words, *places):
        return [f"n{rng.integers(10**9)}" if i in places else w for i, w in enumerate(words)]

    rng, base = np.random.default_rng(9), [f"b{i}" for i in range(150)]
    for size in (50, 150):
        close = [changed(base, 5 + i % 30, 45 + i % 30) for i in range(size)]
        apart = [changed(base, *(5 + i * 7 % 30 + x for x in (0, 30, 70, 100))) for i in range(size)]
        linked = [changed(w, 65 + i, 95 + i) for i, w in enumerate(close[:10])]
        sets = [sorted({hash(tuple(w[i:i + 5])) % 2**31 for i in range(146)}) for w in (base, *close, *apart, *linked)]
        members = spark.createDataFrame([(1, i, i if i > size else 0, len(s)) for i, s in enumerate(sets)],
                                        "band long, doc long, home long, n_shingles int")
        found = {frozenset(r) for r in pairs_by_rare_shingles(
            members, spark.createDataFrame(list(enumerate(sets)), "doc long, shingles array<int>")).collect()}
        assert {frozenset((1 + i, 1 + 2 * size + i)) for i in range(10)} <= found
        assert len(found) <= 10 + size // 5
