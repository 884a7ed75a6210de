import hashlib
import random
import re

from hirescope.llm.personal_data import (
    anchors, document_personal_data, find_spans, KINDS, luhn_valid, redact_personal_data,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def direct_spans(text):
    """The four base kinds by plain pattern search over the whole text."""
    out = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn_valid(digits)
                    or kind == "phone" and 10 <= len(digits) <= 15):
                out.append((m.start(), order, m.end()))
    return sorted(out)


def test_base_kinds_equal_plain_search():
    """Random strings from a small alphabet, made up for the test, reach the patterns' corner cases."""
    automaton, rng = anchors(), random.Random(3)
    samples = ["".join(rng.choices("a@b.c-+1234 5()%_\n٣é", k=rng.randrange(60))) for _ in range(10_000)]
    samples += ["".join(rng.choices("0123456789-. ", [9] * 10 + [1, 2, 1], k=40)) for _ in range(10_000)]
    samples += ["4111 1111 1111 1111", "+1 (555) 010-9999", "a@b@c.de", "x@y.z@q.r", "1.2.3.4.5.6.7.8.9", "1" * 50_000]
    hits = 0
    for text in samples:
        got = [s for s in find_spans(text, automaton) if s[1] < 4]
        assert got == direct_spans(text), text
        hits += len(got)
    assert hits > 200


def test_cued_kinds():
    """All values are made up for the test."""
    text = ('IBAN GB82 WEST 1234 5698 7654 32 and SSN 123-45-6789, see https://bob:hunter2@host.example/x '
            'token = "0123456789abcdef0123"')
    assert [KINDS[k] for _, k, _ in find_spans(text, anchors())] == ["iban", "ssn", "login", "email", "secret"]


def test_query_and_redaction(spark, tmp_path):
    """The addresses are made up for the test."""
    texts = [None, "", "mail é bob@site.example now", "from 10.0.0.300 or 10.0.0.3", "x" * 200_000 + " a@b.cd"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as spans", "2 as kind")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in document_personal_data(spark, str(tmp_path)).collect()}
    assert rows[2].spans == "email:7:23" and rows[2].n_email == 1
    assert rows[3].spans == "ip:19:27" and rows[4].spans == "email:200001:200007"
    assert rows[0].base_sha256 == rows[1].base_sha256 == hashlib.sha256(b"").hexdigest()
    clean = {r.doc_id: r.text for r in redact_personal_data(docs).collect()}
    assert clean[2] == "mail é <EMAIL> now" and clean[0] is None and clean[1] == ""
    assert redact_personal_data(docs).columns == docs.columns
    assert redact_personal_data(docs.where("false")).count() == 0
