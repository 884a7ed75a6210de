import random
import zlib
from hashlib import sha256

import pytest

from hirescope.llm import merkle_manifest as merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, tree int"


def h(text):
    return sha256(text.encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return h("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def plain_tree(nodes):
    """Root and, per leaf, the siblings on its way up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(at):
            if p ^ 1 < len(nodes):
                proofs[i].append(nodes[p ^ 1])
            at[i] = p >> 1
        nodes = [h("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", range(1, 9))
def test_addresses_place_every_node_once_and_halve_the_height(levels):
    place = merkle.addresses(levels)
    assert sorted(place) == list(range(2 ** levels - 1))
    top = 2 ** (levels // 2) - 1
    assert sorted(place[:top]) == list(range(top))


def test_manifest_equals_plain_trees(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i, "text é" * (i % 5), rng.choice(["de", "en", "en", "en", None]), None if i % 9 == 0 else "web", i % 50)
            for i in range(2600)]
    rows += [(5, "again", "en", "web", 1), (5, "again", "en", "web", 1), (None, None, "fr", None, None),
             (7, "x" * 300_000, "xx", "web", None), (8, "", "xx", "", 0)]
    shuffled = [(*r, "clash", 1) for r in rows]
    rng.shuffle(shuffled)
    spark.createDataFrame(shuffled, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    got = merkle.document_proofs(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)

    by_lang = {}
    for doc_id, text, lang, source, n_chars in rows:
        by_lang.setdefault(lang, []).append((doc_id, leaf(doc_id, source, lang, n_chars, text), n_chars))
    langs = sorted(by_lang, key=lambda x: (x is not None, x or ""))
    trees = {lang: sorted(by_lang[lang], key=lambda r: (r[0] is not None, r[0] or 0, r[1])) for lang in langs}
    built = {lang: plain_tree([r[1] for r in trees[lang]]) for lang in langs}
    root, upper = plain_tree([built[lang][0] for lang in langs])
    expected = []
    for lang, above in zip(langs, upper, strict=True):
        for (doc_id, digest, n_chars), proof in zip(trees[lang], built[lang][1], strict=True):
            drilled = doc_id is not None and n_chars is not None and zlib.crc32(str(doc_id).encode()) % 7 == 0
            expected.append((str(doc_id), digest, built[lang][0], root, h("".join(proof + above)), not drilled))
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got) == sorted(expected)
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_one_row_and_no_rows(spark, tmp_path):
    one = spark.createDataFrame([(1, "a", "en", "web", 1, "", 1)], SCHEMA)
    one.write.parquet(str(tmp_path / "one" / "documents.parquet"))
    row = merkle.document_proofs(spark, str(tmp_path / "one")).first()
    assert row.leaf == row.subroot == row.root and row.proof_sha256 == h("")
    one.where("false").write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert merkle.document_proofs(spark, str(tmp_path / "none")).count() == 0
