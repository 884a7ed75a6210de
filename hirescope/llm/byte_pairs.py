"""Byte-level BPE encoding and decoding in SQL.

Each Python worker keeps an in-process DuckDB with the merge table.  Words not
seen before become rows (word and position, token); a recursive query joins
neighbouring tokens with the merge table and contracts each word's leftmost
pair of minimum rank, until no pair can be merged.  Decoding joins tokens with
their bytes and puts them together by an ordered aggregation.

The words of the split pattern repeat a lot, so the results of about
``MAX_WORDS`` words are kept by the worker; whole texts are put together from them.

Defined results for odd input: a null text counts as empty and has no tokens;
a word of any length is one word.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructType

MAX_WORDS = 400_000
#: The split pattern of the rank files; \s in it leaves out the control characters that Python's \s has.
SPACE, OTHER = r"\p{White_Space}", r"\P{White_Space}"
SPLIT = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^\p{{White_Space}}\p{{L}}\p{{N}}]+|{SPACE}+(?!{OTHER})|{SPACE}+")
#: Texts of white space, Latin letters and common signs, and the same split pattern for them without Unicode tables.
PLAIN = re.compile("[\t-\r -~\x85\xa0-\u024f\u2010-\u2027\u2030-\u205e]*")
LETTERS, NUMBERS = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼½¾"
PLAIN_SPLIT = re.compile(
    rf" ?[{LETTERS}]+|'(?:[stmd]|re|ve|ll)| ?[{NUMBERS}]+| ?[^\s{LETTERS}{NUMBERS}]+|\s+(?!\S)|\s+")
#: Words of more bytes contract many pairs in a round, or they would take a round for each.
LONG_WORD = 64

# ``spot`` is the word's number times 2**32 plus the position of a token's first byte.
# A token that its left neighbour has taken in stays as a row without id.
# The leftmost pair of minimum rank is the smallest number made of its rank and the places of both tokens, 6 bits each.
CONTRACT_ONE = """
with recursive state(spot, id) using key (spot) as (
    select spot, id from bytes
    union all
    select spot, case when (spot & 63) = ((pair >> 6) & 63) then pair >> 12 when (spot & 63) = (pair & 63) then null else id end
    from (select * from state where id is not null) s
    join (
        select spot >> 32 as word, min((merged::bigint << 12) + ((spot & 63) << 6) + (next_spot & 63)) as pair
        from (select spot, id, lead(id) over (order by spot) as next, lead(spot) over (order by spot) as next_spot
              from state where id is not null)
        join merges on first = id and second = next
        where next_spot >> 32 = spot >> 32
        group by 1
    ) pick on s.spot >> 32 = pick.word
)
select spot, id from state where id is not null order by spot
"""

# All pairs of the word's minimum rank are contracted from the left, up to the first
# one that may bring about a pair of lower rank.  Of overlapping pairs every other one counts.
CONTRACT_MANY = """
with recursive state(spot, id) using key (spot) as (
    select spot, id from bytes
    union all
    select spot, case when taken then best when lag(taken) over word then null else id end
    from (
        select *, hit and place <= coalesce(min(case when risky then place end) over (partition by spot >> 32), place) as taken
        from (
            select p.*, hit and least(l.merged, m.merged, r.merged) < best as risky
            from (
                select * replace (hit and (place - coalesce(max(case when not hit then place end) over word, 0)) % 2 = 1 as hit)
                from (
                    select *, coalesce(merged = best, false) as hit from (
                        select s.*, merged, min(merged) over (partition by spot >> 32) as best
                        from (select spot, id, lead(id) over word as next, lead(id, 2) over word as after,
                                     lag(id) over word as before, row_number() over word as place
                              from state where id is not null window word as (partition by spot >> 32 order by spot)) s
                        left join merges on first = id and second = next)
                    where best is not null)
                window word as (partition by spot >> 32 order by spot)) p
            left join merges l on l.first = before and l.second = best
            left join merges m on m.first = best and m.second = best
            left join merges r on r.first = best and r.second = after))
    window word as (partition by spot >> 32 order by spot)
)
select spot, id from state where id is not null order by spot
"""

DECODE = """
select list_number, string_agg(hex, '' order by place) as hex
from tokens join vocabulary using (id) group by list_number order by list_number
"""


class Codec:
    """Encoder and decoder for one rank file (a base64 token and its rank per line)."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        merges = [(self.ranks[t[:i]], self.ranks[t[i:]], rank) for t, rank in self.ranks.items()
                  for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks]
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "600MB"})
        first, second, merged = (pa.array(c, pa.int32()) for c in zip(*merges))
        self.table("merges", first=first, second=second, merged=merged)
        self.table("vocabulary", id=pa.array(self.ranks.values(), pa.int32()), hex=[t.hex() for t in self.ranks])
        #: By word: its ids as bytes, its ids as text, and the bytes decoded from them.
        self.known: tuple[dict[str, bytes], dict[str, str], dict[str, bytes]] = ({}, {}, {})

    def table(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"create or replace table {name} as select * from given")
        self.db.unregister("given")

    def encode_words(self, words: list[bytes]) -> dict[bytes, list[int]]:
        """The token ids of each distinct word.  A word that is a token itself stays whole."""
        out = {w: [self.ranks[w]] for w in words if w in self.ranks}
        rest = [w for w in dict.fromkeys(words) if w and w not in out]
        for part, query in (([w for w in rest if len(w) <= LONG_WORD], CONTRACT_ONE),
                            ([w for w in rest if len(w) > LONG_WORD], CONTRACT_MANY)):
            if part:
                lengths = np.array([len(w) for w in part])
                starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
                content = np.frombuffer(b"".join(part), np.uint8)
                spots = (np.repeat(np.arange(len(part)), lengths) << 32) + np.arange(len(content)) - starts
                self.table("bytes", spot=spots, id=self.byte_ids[content])
                got = self.db.execute(query).fetchnumpy()
                cuts = np.searchsorted(got["spot"], np.arange(len(part) + 1) << 32).tolist()
                ids = got["id"].tolist()
                out.update((w, ids[a:b]) for w, a, b in zip(part, cuts, cuts[1:]))
        return out

    def decode(self, lists: list[list[int]]) -> list[bytes]:
        """The bytes of each list of token ids."""
        lengths = [len(x) for x in lists]
        if not sum(lengths):
            return [b""] * len(lists)
        ids = np.fromiter(chain.from_iterable(lists), np.int32)
        self.table("tokens", list_number=np.repeat(np.arange(len(lists)), lengths), place=np.arange(len(ids)), id=ids)
        out = [b""] * len(lists)
        for number, hexed in self.db.execute(DECODE).fetchall():
            out[number] = bytes.fromhex(hexed)
        return out

    def round_trips(self, texts: list[str]) -> Iterator[tuple[Iterator[bytes], Iterator[str], Iterator[bytes]]]:
        """For each text, by word: its ids as bytes, its ids as text, and the bytes decoded from them.

        Read them before the next text's.
        """
        split = [(PLAIN_SPLIT if PLAIN.fullmatch(t) else SPLIT).findall(t) for t in texts]
        used: set[str] = set()
        used.update(*split)
        if len(self.known[0]) > MAX_WORDS:  # frequent words are among these texts too
            self.known = tuple({w: kept[w] for w in used if w in kept} for kept in self.known)
        self.learn([w for w in used if w not in self.known[0]])
        for words in split:
            yield tuple(map(kept.__getitem__, words) for kept in self.known)

    def learn(self, new: list[str]) -> None:
        """Encodes and decodes words that are not known yet."""
        content = [w.encode("utf-8", "replace") for w in new]
        found = self.encode_words(content)
        lists = [found[w] for w in content]
        ids, names, decoded = self.known
        ids.update((w, np.array(x, np.int32).tobytes()) for w, x in zip(new, lists))
        names.update((w, ",".join(map(str, x))) for w, x in zip(new, lists))
        decoded.update(zip(new, self.decode(lists)))


@cache
def codec(path: str) -> Codec:
    """One codec per Python worker and rank file."""
    return Codec(path)


def in_groups(texts: pa.Array, letters: int = 8_000_000):
    """The texts of an Arrow column in lists of bounded total length; a null is an empty text."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size > letters:
            yield group
            group, size = [], 0
    yield group


def encode_texts(docs: DataFrame, ranks: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Adds the token ids of each text."""

    @arrow_udf(ArrayType(IntegerType()))
    def ids(texts: pa.Array) -> pa.Array:
        out = []
        for group in in_groups(texts):
            out += [np.frombuffer(b"".join(ids), np.int32) for ids, _, _ in codec(ranks).round_trips(group)]
        return pa.array(out, pa.list_(pa.int32()))

    return docs.withColumn(into, ids(F.col(text)))


def decode_tokens(docs: DataFrame, ranks: str, ids: str = "ids", into: str = "content") -> DataFrame:
    """Adds the bytes that each list of token ids stands for; a null list gives no bytes."""

    @arrow_udf(BinaryType())
    def content(lists: pa.Array) -> pa.Array:
        return pa.array(codec(ranks).decode([x.as_py() or [] for x in lists]), pa.binary())

    return docs.withColumn(into, content(F.col(ids)))


DIGESTS = StructType().add("n_tokens", LongType()).add("ids_sha256", StringType()).add("decoded_sha256", StringType())


def round_trip_digests(docs: DataFrame, ranks: str, text: str = "text", into: str = "digests") -> DataFrame:
    """Adds digests of each text's ids and of the bytes decoded from them, without moving either."""

    @arrow_udf(DIGESTS)
    def digests(texts: pa.Array) -> pa.Array:
        counts, encoded, decoded = [], [], []
        for group in in_groups(texts):
            for _, names, content in codec(ranks).round_trips(group):
                listed = ",".join(names)
                counts.append(listed.count(",") + bool(listed))
                encoded.append(sha256(listed.encode()).hexdigest())
                decoded.append(sha256(b"".join(content)).hexdigest())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(encoded, pa.string()),
                                           pa.array(decoded, pa.string())], names=DIGESTS.names)

    return docs.withColumn(into, digests(F.col(text)))


def document_round_trips(spark: SparkSession, tables_dir: str, ranks: str | None = None) -> DataFrame:
    """Every document encoded and decoded again."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return round_trip_digests(docs, ranks).select("doc_id", "digests.*")
