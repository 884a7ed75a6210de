import os
import random
from hashlib import sha256

import pytest
import tiktoken

from hirescope.llm.byte_pairs import PLAIN, Codec, decode_tokens, document_round_trips, encode_texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=Codec(ranks).ranks, special_tokens={})


def samples():
    rng = random.Random(7)
    mixed = "ab e'stvreldmth \n\t 　\x85\x1cé1²!?''  ñ中\U0001F600́"
    texts = ["".join(rng.choices(mixed, k=rng.randrange(60))) for _ in range(3000)]
    texts += ["".join(rng.choices("aeinst", k=rng.randrange(60, 400))) for _ in range(60)]
    return texts + ["", "a" * 5001, "e" * 5000, "-" * 3000, " " * 999, "ab" * 2000, "中文" * 200, "<|endoftext|> x"]


def test_ids_equal_the_library(ranks, library):
    codec, texts = Codec(ranks), samples()
    for text, (_, names, content) in zip(texts, codec.round_trips(texts)):
        want = library.encode_ordinary(text)
        assert ",".join(names) == ",".join(map(str, want)), text[:80]
        assert b"".join(content) == text.encode()


def test_round_trip_over_tables(spark, tmp_path, ranks, library):
    texts = [None, "", "é word", "word " * 2000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' as digests")
    back = decode_tokens(encode_texts(docs, ranks), ranks).collect()
    assert [bytes(r.content).decode() for r in back] == [t or "" for t in texts]
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in document_round_trips(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        want = library.encode_ordinary(text or "")
        assert rows[i].n_tokens == len(want)
        assert rows[i].ids_sha256 == sha256(",".join(map(str, want)).encode()).hexdigest()
        assert rows[i].decoded_sha256 == sha256((text or "").encode()).hexdigest()


def test_frequent_words_stay_known_and_memory_is_bounded(ranks, library, monkeypatch):
    monkeypatch.setattr("hirescope.llm.byte_pairs.MAX_WORDS", 100)
    codec, learned = Codec(ranks), []
    learn = codec.learn
    monkeypatch.setattr(codec, "learn", lambda words: learned.extend(words) or learn(words))
    for start in range(0, 1000, 50):
        # Made-up words, each in one text only, beside a frequent one.
        texts = [f"Common {''.join(chr(97 + int(d)) for d in str(i))}, Common" for i in range(start, start + 50)]
        for text, (ids, names, content) in zip(texts, codec.round_trips(texts)):
            assert ",".join(names) == ",".join(map(str, library.encode_ordinary(text)))
            assert b"".join(content) == text.encode()
        assert all(len(kept) <= 160 for kept in codec.known)
    assert learned.count(" Common") == 1


def test_plain_characters_have_the_librarys_ids(ranks, library):
    characters = [chr(c) for c in range(0x2100) if PLAIN.fullmatch(chr(c))]
    texts = [text for c in characters for text in (f"a{c} {c}", f" {c}a", f"1{c}{c}1", f"- {c}-", f"'{c}", f"{c}'s", f"  {c}  ")]
    for text, (_, names, _) in zip(texts, Codec(ranks).round_trips(texts)):
        assert ",".join(names) == ",".join(map(str, library.encode_ordinary(text))), text
