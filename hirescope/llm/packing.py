"""Packing of tokenized documents into sequences of fixed length.

Documents are cut into full windows, a piece whose length is a multiple of
``GRAIN``, and a short tail.  Which pieces share a sequence is decided on their
length histogram alone, whose size does not depend on the corpus: all
combinations of a few lengths that fill a window exactly are enumerated,
non-negative least squares solves how often each should be used to match the
histogram, the counts are rounded down to what is there, and the remaining
pieces and tails are packed greedily, again by histogram.  Pieces then find
their place by their rank among the pieces of equal length.

Defined results for odd input: a null text counts as empty and holds only the
end token; repeated rows are packed one by one; an empty table gives no
sequences; extra columns of the pieces are carried along.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pandas_udf
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType
from tokenizers import Tokenizer

from hirescope.operators.sampling import sequence_number
from hirescope.session import run_dir, shared_dir

WINDOW = 4096
GRAIN = 128
DEPTH = 6
END_TOKEN = 2
MAX_WORDS = 300_000
WORD = re.compile(r"[\S\x1c-\x1f]+")
#: Texts of white space, Latin letters and common signs, whose lower case and splitting need no Unicode tables.
PLAIN = re.compile("[\t-\r -~\x85\xa0-\u012f\u0131-\u0239\u023b-\u023d\u023f-\u024f\u2010-\u2027\u2030-\u205e]*")
LETTERS, NUMBERS = "a-zªµºß-öø-ʯ", "0-9²³¹¼½¾"
#: The tokenizer's split pattern for plain texts in lower case.
PLAIN_PARTS = re.compile(rf"[{LETTERS}]+|[{NUMBERS}]|'(?:[stmd]|re|ve|ll)|[^\s{LETTERS}{NUMBERS}]+")
SPLIT_RULE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class WordEncoder:
    """Token ids of texts for a tokenizer that drops white space, so that every word stands alone.

    The tokenizer must lower-case texts and end each part of its split pattern with a
    token that closes words.  Plain texts are put together from the ids of their parts,
    which repeat a lot; new parts are encoded together as one text.  Texts with other
    characters or special strings are put together from words that are encoded whole.
    Ids are kept as little-endian 32-bit numbers.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        rules = json.loads(self.tokenizer.to_str())
        self.splits_plainly = rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] == SPLIT_RULE
        self.special = re.compile("|".join(re.escape(t["content"]) for t in rules["added_tokens"]) or "(?!)")
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closing[[i for token, i in vocabulary.items() if token.endswith(rules["model"]["end_of_word_suffix"])]] = True
        self.known: dict[str, bytes] = {}

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(f.ids, "<u4").tobytes() for f in found]

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        """Ids of each part, from encoding all of them as one text."""
        ids = np.frombuffer(self.encode_whole([" ".join(parts)])[0], "<u4")
        ends = np.flatnonzero(self.closing[ids]) + 1
        if len(ends) != len(parts):
            return self.encode_whole(parts)
        flat, ends = ids.tobytes(), (4 * ends).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        split, parts, words = [], set(), set()
        for text in texts:
            plain = self.splits_plainly and PLAIN.fullmatch(text) and not self.special.search(text)
            split.append(PLAIN_PARTS.findall(text.lower()) if plain else WORD.findall(text))
            (parts if plain else words).update(split[-1])
        if len(self.known) > MAX_WORDS:  # frequent words are among these texts too
            self.known = {w: self.known[w] for w in parts | words if w in self.known}
        for new, encode in ((parts, self.encode_parts), (words, self.encode_whole)):
            new = [w for w in new if w not in self.known]
            self.known.update(zip(new, encode(new)))
        for words in split:
            yield b"".join(map(self.known.__getitem__, words))


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker and tokenizer file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core already
    return WordEncoder(path)


def cuts(length: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: full windows, a multiple of the grain, and a tail."""
    full = length - length % WINDOW
    even = length - length % GRAIN
    pieces = [(start, WINDOW) for start in range(0, full, WINDOW)]
    return pieces + [(a, b - a) for a, b in ((full, even), (even, length)) if b > a]


PIECE = StructType().add("start", LongType()).add("length", LongType()).add("ids", BinaryType()).add("doc_tokens", LongType())


def tokenized_pieces(docs: DataFrame, tokenizer: str, text: str = "text", into: str = "piece", width: int = 4) -> DataFrame:
    """One row per piece: the document's columns but ``text``, and the struct ``piece``.

    ``piece`` has start, length, ids (little-endian numbers of ``width`` bytes) and
    doc_tokens, the document's length with its end token.
    """
    end = np.array([END_TOKEN], "<u4").tobytes()

    @arrow_udf(ArrayType(PIECE))
    def pieces(texts: pa.Array) -> pa.Array:
        encoder, ends, rows = word_encoder(tokenizer), [0], []
        for start in range(0, len(texts), 500):
            for ids in encoder.encode([t.as_py() or "" for t in texts[start:start + 500]]):
                ids += end
                total = len(ids) // 4
                ids = ids if width == 4 else np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes()
                rows += [(s, n, ids[width * s:width * (s + n)], total) for s, n in cuts(total)]
                ends.append(len(rows))
        starts, lengths, parts, totals = zip(*rows) if rows else ((), (), (), ())
        flat = pa.StructArray.from_arrays([pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                                           pa.array(parts, pa.binary()), pa.array(totals, pa.int64())], names=PIECE.names)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)

    return docs.withColumn(into, F.explode(pieces(F.col(text)))).drop(text)


def fillings(total: int, depth: int, largest: int | None = None) -> Iterator[list[int]]:
    """All ways to write ``total`` as a sum of at most ``depth`` parts, largest first."""
    if total == 0:
        yield []
    elif depth:
        for part in range(min(total, largest or total), 0, -1):
            if part * depth >= total:
                for rest in fillings(total - part, depth - 1, part):
                    yield [part, *rest]


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by the active-set method."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[1]):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        best = int(np.argmax(gain))
        if gain[best] <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        active[best] = True
        while True:
            free = np.zeros_like(x)
            free[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            wrong = active & (free <= 0)
            if not wrong.any():
                break
            step = np.min(x[wrong] / (x[wrong] - free[wrong] + 1e-300))
            x += step * (free - x)
            active &= x > 1e-12
            x[~active] = 0
        x = free
    return x


def plan_sequences(histogram: dict[int, int]) -> list[tuple[int, dict[int, int]]]:
    """(repeats, {length: pieces per sequence}) for sequences that together hold every piece."""
    left = {n: c for n, c in sorted(histogram.items(), reverse=True) if c}
    plan: list[tuple[int, dict[int, int]]] = []

    def use(pattern: dict[int, int], most: int) -> None:
        repeats = min(most, *(left.get(n, 0) // k for n, k in pattern.items()))
        if repeats > 0:
            plan.append((repeats, pattern))
            for n, k in pattern.items():
                left[n] -= repeats * k

    grains = WINDOW // GRAIN
    combinations = list(fillings(grains, DEPTH))
    matrix = np.zeros((grains, len(combinations)))
    for j, parts in enumerate(combinations):
        for part in parts:
            matrix[part - 1, j] += 1
    counts = np.array([left.get(GRAIN * (i + 1), 0) for i in range(grains)], float)
    repeats = nonnegative_least_squares(matrix, counts / max(1.0, counts.max())) * max(1.0, counts.max())
    for j in np.argsort(-repeats, kind="stable"):
        if repeats[j] < 0.5:
            break
        lengths, per = np.unique(combinations[j], return_counts=True)
        use({int(n) * GRAIN: int(k) for n, k in zip(lengths, per)}, round(repeats[j]))
    while any(left.values()):
        room, pattern = WINDOW, {}
        for n, count in left.items():
            if k := min(count, room // n):
                pattern[n] = k
                room -= k * n
        use(pattern, max(left.values()))
    return plan


def place_table(plan: list[tuple[int, dict[int, int]]], histogram: dict[int, int]) -> np.ndarray:
    """Rows (first rank, pieces per sequence, first sequence, offset, length), by rank.

    Ranks count the pieces from 1 in order of length.
    """
    rank, after = {}, 1
    for n in sorted(histogram):
        rank[n], after = after, after + histogram[n]
    rows, sequence = [], 0
    for repeats, pattern in plan:
        offset = 0
        for n, k in pattern.items():
            rows.append((rank[n], k, sequence, offset, n))
            rank[n] += repeats * k
            offset += k * n
        sequence += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, length: str = "length", order: tuple[str, ...] = ("doc_id", "start")) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of at most ``WINDOW`` tokens.

    All columns are sorted along, so pass digests or keys rather than token ids
    unless the sequences are to be written out.
    """
    shared_dir(pieces.sparkSession)
    pieces = pieces.checkpoint(eager=True)
    # At most one row per length up to WINDOW.
    histogram = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}
    places = place_table(plan_sequences(histogram), histogram)

    @pandas_udf("sequence_id long, offset long")
    def place(ranks: pd.Series) -> pd.DataFrame:
        ranks = ranks.to_numpy()
        first, per, sequence, offset, n = places[np.searchsorted(places[:, 0], ranks, side="right") - 1].T
        return pd.DataFrame({"sequence_id": sequence + (ranks - first) // per, "offset": offset + (ranks - first) % per * n})

    numbered = sequence_number(pieces, [length, *order], "_rank")
    return numbered.withColumn("_place", place("_rank")).select(*pieces.columns, "_place.*")


def sequences(packed: DataFrame) -> DataFrame:
    """The sequences of packed pieces that carry ``ids``: sequence_id, ``ids`` and the ``pieces`` they come from.

    ``pieces`` has offset, doc_id, start and length, in the order of the sequence.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids")))  # at most WINDOW tokens
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p.ids)).alias("ids"),
        F.transform("parts", lambda p: p.dropFields("ids")).alias("pieces"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def training_sequences(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The documents as packed sequences of token ids (little-endian 32-bit numbers), with the pieces they come from.

    Only keys and lengths are sorted for packing.  The ids are stored once, under a
    number for each piece because document ids may repeat, and join their places afterwards.
    On the way they take two bytes each if the vocabulary allows it.
    """
    tokenizer = tokenizer or default_tokenizer()
    width = 2 if Tokenizer.from_file(tokenizer).get_vocab_size() <= 1 << 16 else 4

    @arrow_udf(BinaryType())
    def widened(ids: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(i.as_buffer(), f"<u{width}").astype("<u4").tobytes() for i in ids], pa.binary())

    folder = run_dir(docs.sparkSession, "token_pieces")
    tokenized_pieces(docs.select("doc_id", "text"), tokenizer, width=width).select(
        F.monotonically_increasing_id().alias("number"), "doc_id", "piece.start", "piece.length",
        "piece.ids").write.parquet(folder)
    stored = docs.sparkSession.read.parquet(folder)
    places = pack(stored.drop("ids"), order=("doc_id", "start", "number"))
    packed = sequences(places.join(stored.select("number", "ids"), "number"))
    return packed.withColumn("ids", widened("ids"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of the documents table with its place in a sequence and the checksum of its token ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return pack(tokenized_pieces(docs, default_tokenizer()).select(
        "doc_id", "piece.start", "piece.length", F.crc32("piece.ids").alias("ids_crc32"), "piece.doc_tokens"))
