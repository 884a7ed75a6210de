import random
import re
from math import ceil

from hirescope.llm import license_scan as scan

SCHEMA = "doc_id long, text string, label string, words int"


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_result(text):
    """Compares every block with every template."""
    words = plain_words(text)
    places, base, labels, score = [], set(), set(), 0.0
    for t in scan.PHRASES:
        phrase = t.text.split()
        found = [i for i in range(len(words)) if words[i:i + len(phrase)] == phrase]
        if found:
            places += found
            base.add(t.label)
            score = 1.0
    reach = scan.BLOCK_STEP + max(len(t.text.split()) for t in scan.PHRASES + scan.NOTICES) - 1
    for t in scan.NOTICES:
        template = set(t.text.split())
        for start in range(0, len(words), scan.BLOCK_STEP):
            common = len(template & set(words[start:start + reach]))
            if common >= ceil(scan.CONTAINMENT * len(template) - 1e-9):
                labels.add(t.label)
                score = max(score, common / len(template))
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | labels)), round(score, 9))


def test_scan_equals_comparing_everything(spark, tmp_path):
    rng = random.Random(11)
    common = "the of this is under to a software mit und Ünder work version license 4 0 by cc".split()
    texts = [None, "", " ", "MIT License", "mit-license, MIT\nLICENSE mit license", "the mit licenses", "license mit",
             "Straße İstanbul apache LICENSE general public license", "x " * 200_000 + "mit license"]
    for _ in range(400):
        words = [rng.choice(common) for _ in range(rng.randrange(0, 300))]
        for t in rng.sample(scan.NOTICES + scan.PHRASES, rng.randrange(0, 3)):
            notice = [w for w in t.text.split() if rng.random() > 0.12]
            at = rng.randrange(0, len(words) + 1)
            words[at:at] = notice
        texts.append(" ".join(words))
    texts += texts[10:12] * 3
    rows = [(i % 300, t, "clash", 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(6).write.parquet(str(tmp_path / "documents.parquet"))
    got = scan.document_licenses(spark, str(tmp_path)).collect()
    found = sorted((r.doc_id, str((*r[1:7], round(r.score, 9)))) for r in got)
    assert found == sorted((i, str(plain_result(t))) for i, t, *_ in rows)


def test_no_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert scan.document_licenses(spark, str(tmp_path)).count() == 0
