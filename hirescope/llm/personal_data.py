"""Personal data in texts, found by anchors and grown by local parsers.

One Aho-Corasick pass finds every place where personal data can begin or hinge:
at-signs, plus signs, digits, address schemes and cue words.  A small parser
for each kind then grows the span around its anchor and checks it (number
ranges, check digits).  The work per character is constant, however long
the text.

Kinds, in the order that breaks ties: ``email``, ``ip``, ``card``, ``phone``;
then those that need a cue: ``iban``, ``ssn``, ``login`` (an address with user
and password) and ``secret`` (a quoted or bare value given to a token or
password).  Spans count code points, end exclusive; spans of one kind never
overlap.

Defined results for odd input: a null text has no spans and stays null when
redacted; repeated rows are treated one by one; other columns pass untouched,
whatever their names.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "login", "secret")
BASE_KINDS = KINDS[:4]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"[:\s]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
SSN = re.compile(r"[:\s#]{0,3}([0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9])")
LOGIN = re.compile(r"[^\s:/@]+:[^\s/@]+@[A-Za-z0-9.-]+")
SECRET = re.compile(r"""["']?\s{0,3}[=:]\s{0,3}["']?([A-Za-z0-9_+/=.-]{16,})""")
CUES = {
    "iban": ("IBAN", "iban", "Iban"),
    "ssn": ("SSN", "ssn", "Social Security"),
    "secret": ("token", "password", "secret", "api_key", "apikey", "access_key"),
}


def luhn_valid(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def iban_valid(code: str) -> bool:
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for anchor, kind in [("@", "email"), ("+", "phone"), ("://", "login"), *((d, "digit") for d in "0123456789")]:
        found.add_word(anchor, kind)
    for kind, words in CUES.items():
        for word in words:
            found.add_word(word, kind)
    found.make_automaton()
    return found


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """(start, index in KINDS, end) of every finding, in order."""
    spans: list[tuple[int, int, int]] = []
    done = dict.fromkeys(KINDS, 0)  # where the last candidate of each kind ended

    def add(kind: str, start: int, end: int) -> None:
        spans.append((start, KINDS.index(kind), end))
        done[kind] = end

    for at, cue in automaton.iter(text):
        if cue == "digit":
            if at >= done["card"]:
                run = DIGITS.match(text, at)
                done["card"] = run.end()
                if 14 <= run.end() - at <= 37:
                    digits = run[0].replace(" ", "").replace("-", "")
                    if 14 <= len(digits) <= 19 and luhn_valid(digits):
                        add("card", at, run.end())
            if at >= done["ip"]:
                chain = DOTTED.match(text, at)
                done["ip"] = chain.end()
                if "." in chain[0]:
                    add_addresses(chain[0], at, spans)
        elif cue == "email":
            start = at
            while start > done["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (domain := DOMAIN.match(text, at + 1)):
                add("email", start, domain.end())
        elif cue == "phone":
            if (number := PHONE.match(text, at)) and 10 <= sum(map(str.isdigit, number[0])) <= 15:
                add("phone", at, number.end())
        elif cue == "login":
            if at >= done["login"] and (login := LOGIN.match(text, at + 1)):
                add("login", at + 1, login.end())
        elif at >= done[cue]:
            value = {"iban": IBAN, "ssn": SSN, "secret": SECRET}[cue].match(text, at + 1)
            if value and (cue != "iban" or iban_valid(value[1].replace(" ", ""))):
                add(cue, value.start(1), value.end(1))
    spans.sort()
    return spans


def add_addresses(chain: str, start: int, spans: list[tuple[int, int, int]]) -> None:
    """Every four numbers of a dotted chain are one address, if none exceeds 255."""
    parts = chain.split(".")
    for i in range(0, len(parts) - 3, 4):
        four = parts[i:i + 4]
        end = start + sum(map(len, four)) + 3
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
            spans.append((start, KINDS.index("ip"), end))
        start = end + 1


SPAN_TYPE = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


@arrow_udf(ArrayType(StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType())))
def spans_of(texts: pa.Array) -> pa.Array:
    automaton = anchors()
    ends, found = [0], []
    for text in texts:
        found += find_spans(text.as_py() or "", automaton)
        ends.append(len(found))
    flat = pa.StructArray.from_arrays([
        pa.array([KINDS[k] for _, k, _ in found], pa.string()), pa.array([s for s, _, _ in found], pa.int32()),
        pa.array([e for _, _, e in found], pa.int32())], fields=list(SPAN_TYPE))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)


@arrow_udf(StringType())
def redacted(texts: pa.Array) -> pa.Array:
    automaton = anchors()
    return pa.array([redact(t.as_py(), automaton) for t in texts], pa.string())


def redact(text: str | None, automaton: ahocorasick.Automaton) -> str | None:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the first names the place."""
    if not text:
        return text
    out, last = [], 0
    for start, kind, end in find_spans(text, automaton):
        if start >= last:
            out += [text[last:start], f"<{KINDS[kind].upper()}>"]
        last = max(last, end)
    return "".join([*out, text[last:]]) if out else text


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "spans") -> DataFrame:
    """Adds a column with the spans (kind, start, end) of each text, by start and then kind."""
    return docs.withColumn(into, spans_of(F.col(text)))


def redact_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows with personal data in ``text`` replaced by markers such as ``<EMAIL>``."""
    return docs.withColumn(text, redacted(F.col(text)))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs).select("doc_id", "spans")
    base = F.filter("spans", lambda s: s.kind.isin(*BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(span_list(base), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))
