import os
import random

import pytest
from tokenizers import Tokenizer

from hirescope.llm import token_counts
from hirescope.llm.token_counts import Transducer, document_token_counts

ALPHABET = "a b'stvreldmth \n\t 　\x85\x1cé1²!?''  ñ中\U0001F600́"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def samples():
    rng = random.Random(5)
    texts = ["".join(rng.choices(ALPHABET, k=rng.randrange(60))) for _ in range(5000)]
    return texts + ["", "a<|endoftext|>b <|endoftext|>", "antidisestablishmentarianism's " * 50, "ab" * 3000, " " * 999]


@pytest.mark.parametrize("chunk", [7, 1 << 16])
def test_counts_equal_the_library(tokenizer, monkeypatch, chunk):
    """Short chunks cut words, white space and contractions anywhere."""
    monkeypatch.setattr(token_counts, "CHUNK", chunk)
    machine, library = Transducer(tokenizer), Tokenizer.from_file(tokenizer)
    for text in samples():
        assert machine.count(text) == len(library.encode(text, add_special_tokens=False).ids), text


def test_maps_compose_associatively(tokenizer):
    machine, rng = Transducer(tokenizer), random.Random(6)
    for _ in range(500):
        a, b, c = (machine.chunk_map("".join(rng.choices(ALPHABET, k=rng.randrange(9)))) for _ in range(3))
        assert machine.compose(machine.compose(a, b), c) == machine.compose(a, machine.compose(b, c))


def test_results_do_not_depend_on_kept_states(tokenizer, monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_STATES", 50)
    monkeypatch.setattr(token_counts, "MAX_WORDS", 5)
    machine, library = Transducer(tokenizer), Tokenizer.from_file(tokenizer)
    for text in samples()[:300]:
        assert machine.count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_query(spark, tmp_path):
    texts = [None, "", "é word", "word " * 2000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' as n_tokens")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: tuple(r)[1:] for r in document_token_counts(spark, str(tmp_path)).collect()}
    assert rows[0] == rows[1] == (0, 0, False)
    assert rows[2] == (7, 2, False) and rows[3][0] == 10_000 and rows[3][2]
