import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from hirescope.llm.packing import (
    PLAIN, WINDOW, cuts, nonnegative_least_squares, pack, packed_documents, plan_sequences, sequences, tokenized_pieces,
    training_sequences, WordEncoder,
)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_ids_equal_the_library(tokenizer):
    rng = np.random.default_rng(2)
    alphabet = list("aB cİs't1²!\n\t \x1c\x85éé中Σ ") + ["<|endoftext|>", " it's "]
    texts = ["".join(rng.choice(alphabet, 30)) for _ in range(3000)]
    library = Tokenizer.from_file(tokenizer)
    for text, ids in zip(texts, WordEncoder(tokenizer).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_least_squares_meets_the_optimality_conditions():
    rng = np.random.default_rng(3)
    for _ in range(20):
        a, b = rng.integers(0, 4, (12, 40)).astype(float), rng.random(12) * 10
        x = nonnegative_least_squares(a, b)
        gradient = a.T @ (a @ x - b)
        assert (x >= 0).all() and (gradient > -1e-6).all() and abs(gradient[x > 1e-9]).max() < 1e-6


@pytest.mark.parametrize("histogram", [
    {}, {1: 1}, {4096: 5}, {2176: 1000}, {128 * i: 997 * i for i in range(1, 33)} | {i: 5000 for i in range(1, 128)}])
def test_plans_hold_every_piece_once(histogram):
    left = dict(histogram)
    for repeats, pattern in plan_sequences(histogram):
        assert repeats > 0 and sum(n * k for n, k in pattern.items()) <= WINDOW
        for n, k in pattern.items():
            left[n] -= repeats * k
    assert not any(left.values())


def test_pieces_tile_documents_and_sequences(spark, tmp_path, tokenizer):
    rng = np.random.default_rng(4)
    texts = [None, "", "same copy"] + ["same copy"] * 50 + [
        " ".join(rng.choice(["word", "Other", "thing.", "x"], n)) for n in rng.integers(1, 9000, 60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as length")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = packed_documents(spark, str(tmp_path)).toPandas()
    library = Tokenizer.from_file(tokenizer)
    for doc_id, part in got.sort_values("start").groupby("doc_id"):
        ids = np.array([*library.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (part.doc_tokens == len(ids)).all() and part.length.sum() == len(ids)
        assert (part.start == part.length.cumsum() - part.length).all()
        for p in part.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes())
    assert got.doc_id.nunique() == len(texts)
    for _, part in got.sort_values("offset").groupby("sequence_id"):
        assert (part.offset == part.length.cumsum() - part.length).all() and part.length.sum() <= WINDOW
    assert got.length.sum() > 0.9 * WINDOW * got.sequence_id.nunique()
    assert packed_documents(spark, str(tmp_path)).where("false").count() == 0


def test_sequences_hold_the_ids(spark, tokenizer):
    docs = spark.createDataFrame([(1, "one two"), (2, "three")], "doc_id long, text string")
    pieces = tokenized_pieces(docs, tokenizer).select("doc_id", "piece.*")
    rows = sequences(pack(pieces)).collect()
    library = Tokenizer.from_file(tokenizer)
    parts = [[*library.encode(t, add_special_tokens=False).ids, 2] for t in ("one two", "three")]
    assert len(rows) == 1 and sorted(np.frombuffer(rows[0].ids, "<u4")) == sorted(sum(parts, []))
    assert pack(pieces.where("false")).count() == 0


def test_training_sequences_hold_every_token_of_every_row(spark, tokenizer):
    texts = ["one two", "three", None, "word " * 5000, "one two", "other words"]
    docs = spark.createDataFrame(list(zip([1, 2, 3, 4, 1, 1], texts)), "doc_id long, text string")  # an id may repeat
    library, found = Tokenizer.from_file(tokenizer), {}
    for row in training_sequences(docs, tokenizer).collect():
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) == sum(p.length for p in row.pieces) <= WINDOW
        for p in row.pieces:
            found.setdefault((p.doc_id, p.start), []).append(ids[p.offset:p.offset + p.length].tolist())
    want = {}
    for doc_id, text in zip([1, 2, 3, 4, 1, 1], texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        for start, length in cuts(len(ids)):
            want.setdefault((doc_id, start), []).append(ids[start:start + length])
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in want.items()}
    assert training_sequences(docs.where("false"), tokenizer).count() == 0


def test_words_put_together_from_parts_have_the_librarys_ids(tokenizer):
    # Made-up words at the borders of what may be split before encoding.
    words = ["O'Reilly's", "we'VE'll", "x<|endoftext|>y", "İ!", "aİ", "'ſ", "é!", "ÀÉ½²3", "soft­hyphen", "a\x1cb", "Ⅷ8", "<|", "ΑΣ", "ŉ", "1234", "--a--",
             "naïve", "漢字kana", "ǅungla", "K9", "́x", "¿qué?"]
    texts = [" ".join(words), *words, "", "   ", "".join(words)]
    encoder = WordEncoder(tokenizer)
    for _ in range(2):  # the second time from the cache
        for text, ids in zip(texts, encoder.encode(texts)):
            expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(ids, "<u4").tolist() == expected, text


def test_frequent_words_stay_known_and_memory_is_bounded(tokenizer, monkeypatch):
    monkeypatch.setattr("hirescope.llm.packing.MAX_WORDS", 100)
    encoder, asked = WordEncoder(tokenizer), []
    whole = encoder.encode_whole
    monkeypatch.setattr(encoder, "encode_whole", lambda texts: asked.extend(" ".join(texts).split()) or whole(texts))
    for start in range(0, 2000, 50):
        # Made-up words, each in one text only, beside a frequent one.
        texts = [f"Common {''.join(chr(97 + int(d)) for d in str(i))}, Common" for i in range(start, start + 50)]
        for text, ids in zip(texts, encoder.encode(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert len(encoder.known) <= 160
    assert asked.count("common") == 1


def test_plain_characters_have_the_librarys_ids(tokenizer):
    characters = [chr(c) for c in range(0x2100) if PLAIN.fullmatch(chr(c))]
    texts = [text for c in characters for text in (f"a{c}", f"{c}a", f"1{c}{c}1", f"-{c}-", f"'{c}", f"{c}'s")]
    encoder = WordEncoder(tokenizer)
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_narrow_pieces_hold_the_same_ids(spark, tokenizer):
    docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    pieces = tokenized_pieces(docs, tokenizer, width=2).select("doc_id", "piece.*")
    want = tokenized_pieces(docs, tokenizer).select("doc_id", "piece.*").collect()
    for narrow, wide in zip(pieces.collect(), want):
        assert np.frombuffer(narrow.ids, "<u2").tolist() == np.frombuffer(wide.ids, "<u4").tolist()
        assert (narrow.doc_id, narrow.start, narrow.length, narrow.doc_tokens) == (wide.doc_id, wide.start, wide.length, wide.doc_tokens)
