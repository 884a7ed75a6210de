"""Exact token counts by a finite-state transducer compiled from a tokenizer.

Byte-level BPE looks global, but the last token of every prefix of a word is
fixed by the last tokens of shorter prefixes: it is the one suffix that is a
token and may follow the token before it.  So the token count of a growing
text is the output of a deterministic transducer: its states hold the last
tokens at those earlier positions from which a token can still grow, and each
transition is annotated with the change in the number of emitted tokens.
Transitions are compiled when a text first needs them and then kept by the
Python worker, up to ``MAX_STATES``.

Texts are read in chunks.  A chunk's state map takes any state the transducer
may be in before the chunk to the state after it and the tokens emitted.  A
word always ends before white space, so all start states agree from the first
such place on: the map is the chunk's ``head`` up to there, which is replayed
from the start state, and a constant for the rest.  Maps compose
associatively, and a text's count is the last element of their prefix scan.
Within the constant part every word is such a chunk itself, whose map is just a
number; the numbers of recent words are kept, so common words are read once.
"""

from __future__ import annotations

import gc
import json
import os
import re
from functools import cache, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

CHUNK = 1 << 16
MAX_STATES = 300_000
MAX_WORDS = 500_000
TOKEN_LIMIT = 1024
#: Endings that are split off as words of their own after an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
#: White space as tokenizers see it, which leaves out four control characters that Python counts.
SPACE, OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
WORD_END = re.compile(f"{OTHER}(?={SPACE})")
WORD = re.compile(f"{SPACE}*{OTHER}+")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary files: printable bytes themselves, others from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class State(dict):
    """Maps a character to (next state, change in the token count).

    ``run``: the class of the current word: ``L`` letters, ``N`` numbers, ``O`` others,
    ``W`` white space, ``'`` after a leading apostrophe, ``.`` after a closed word.
    ``open``: for each place where a token may still begin or grow: its letters so far,
    the token before it, and the count there less the count now.
    ``held``: for white space the last character, which the next word may take, and the
    places before it; after an apostrophe the letters read.
    """

    __slots__ = ("machine", "run", "open", "held")

    def __missing__(self, char: str) -> tuple[State, int]:
        step = self[char] = self.machine.step(self, char)
        return step


EMPTY = (("", None, 0),)


class Transducer:
    """The compiled tokenizer.  ``count`` gives the tokens of a whole text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"] != {
                "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}:
            raise ValueError("only byte-level BPE with the standard word pattern can be compiled")
        self.vocab = frozenset(spec["model"]["vocab"])
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(spec["model"]["merges"])}
        self.growing = {token[:i] for token in self.vocab for i in range(len(token))}
        self.letters = byte_letters()
        self.splitter = Tokenizer.from_file(path).pre_tokenizer
        # Tokens that stand for themselves wherever their string occurs.
        self.added = [t["content"] for t in spec["added_tokens"]]
        self.added_pattern = re.compile("|".join(map(re.escape, self.added))) if self.added else None
        self.made_of = {"".join(pair): pair for pair in self.ranks}
        self.follows, self.edge, self.whole = cache(self.follows), cache(self.edge), cache(self.whole)
        self.char_class = cache(self.char_class)
        self.reset()

    def reset(self) -> None:
        self.words: dict[str, int] = {}
        self.states: dict[tuple, State] = {}
        self.start = self.state(".", EMPTY)

    def state(self, run: str, places: tuple, held: tuple = ()) -> State:
        key = (run, places, held)
        found = self.states.get(key)
        if found is None:
            found = self.states[key] = State()
            found.machine, found.run, found.open, found.held = self, run, places, held
        return found

    def merged(self, word: str) -> list[str]:
        """The tokens of a short word, by applying merges one at a time."""
        parts = list(word)
        while len(parts) > 1:
            rank, i = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The parts that ``token`` has at its left (0) or right (1) end while it is merged, each with the
        rank of the merge that ends it."""
        parts, until = [], len(self.ranks)
        while True:
            parts.append((token, until))
            if token not in self.made_of:
                return parts
            until = self.ranks[self.made_of[token]]
            token = self.made_of[token][side]

    def whole(self, token: str) -> bool:
        """Whether the letters of a token are merged into it, and not into others."""
        return self.merged(token) == [token]

    def follows(self, before: str, token: str) -> bool:
        """Whether ``token`` may come right after ``before``: no merge across their border comes first.

        Of two merges with one rank the left one is made first.
        """
        last = len(self.ranks)
        for left, left_until in self.edge(before, 1):
            for right, right_until in self.edge(token, 0):
                rank = self.ranks.get((left, right), last)
                if rank < left_until and rank <= right_until and rank < last:
                    return False
        return True

    def char_class(self, char: str) -> str:
        """L, N, O or W, as the library's own word pattern sees it."""
        for name, like in (("L", "a"), ("N", "1"), ("O", "!")):
            if len(self.splitter.pre_tokenize_str(like + char)) == 1:
                return name
        return "W"

    def grow(self, places: tuple, char: str) -> tuple[tuple, int]:
        """The places after one more character of a word, and the change in its token count."""
        total = 0
        for letter in map(self.letters.__getitem__, char.encode("utf-8", "replace")):
            grown = [(part + letter, before, count) for part, before, count in places]
            token, change = next((part, count + 1) for part, before, count in grown
                                 if part in self.vocab and self.whole(part)
                                 and (before is None or self.follows(before, part)))
            places = (*((part, before, count - change) for part, before, count in grown if part in self.growing),
                      ("", token, 0))
            total += change
        return places, total

    def begin(self, text: str, run: str) -> tuple[State, int]:
        """A new word of one class that has the given characters so far."""
        places, total = EMPTY, 0
        for char in text:
            places, change = self.grow(places, char)
            total += change
        return self.state(run, places), total

    def step(self, state: State, char: str) -> tuple[State, int]:
        run, kind = state.run, self.char_class(char)
        if kind == "W":
            if run == "W":
                places, change = self.grow(state.held[1], state.held[0])
                return self.white(places, char, self.grow(places, char)[1])
            return self.white(EMPTY, char, self.grow(EMPTY, char)[1])
        if run == "W":
            # The last white space leaves its run; a plain space joins the new word.
            last, before = state.held
            undone = -self.grow(before, last)[1]
            if last == " ":
                after, new = self.begin(last + char, kind)
                return after, new + undone
            alone = self.grow(EMPTY, last)[1]
            after, new = self.open_word(char, kind)
            return after, new + alone + undone
        if run == "'":
            return self.after_apostrophe(state.held[0], char, kind)
        if run == kind:
            places, change = self.grow(state.open, char)
            return self.state(run, places), change
        return self.open_word(char, kind)

    def white(self, before: tuple, char: str, change: int) -> tuple[State, int]:
        return self.state("W", (), (char, before)), change

    def open_word(self, char: str, kind: str) -> tuple[State, int]:
        if char == "'":
            return self.state("'", (), ("",)), self.begin("'", "O")[1]
        return self.begin(char, kind)

    def after_apostrophe(self, read: str, char: str, kind: str) -> tuple[State, int]:
        """``read``: letters since the apostrophe that may still become a contraction."""
        now = self.begin("'", "O")[1] + (self.begin(read, "L")[1] if read else 0)
        if read + char in CONTRACTIONS:
            return self.start, self.begin("'" + read + char, "O")[1] - now
        if any(c.startswith(read + char) for c in CONTRACTIONS):
            return self.state("'", (), (read + char,)), self.begin("'", "O")[1] + self.begin(read + char, "L")[1] - now
        if not read and kind == "O":
            after, total = self.begin("'" + char, "O")
            return after, total - now
        if read and kind == "L":
            after, total = self.begin(read + char, "L")
            return after, total + self.begin("'", "O")[1] - now
        return self.open_word(char, kind)

    def run(self, state: State, text: str) -> tuple[State, int]:
        total = 0
        for char in text:
            state, change = state[char]
            total += change
        return state, total

    def chunk_map(self, chunk: str) -> ChunkMap:
        """What the chunk does to any state before it."""
        end = WORD_END.search(chunk)
        if end is None:
            return ChunkMap(chunk, None, 0)
        words = WORD.findall(chunk, end.end())
        known, total = self.words, 0
        for word in words[:-1]:
            count = known.get(word)
            if count is None:
                count = known[word] = self.run(self.start, word)[1]
            total += count
        rest = end.end() + sum(map(len, words[:-1]))
        after, count = self.run(self.start, chunk[rest:])
        return ChunkMap(chunk[:end.end()], after, total + count)

    def compose(self, first: ChunkMap, second: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks."""
        if first.after is None:
            return ChunkMap(first.head + second.head, second.after, second.count)
        after, count = self.run(first.after, second.head)
        after = after if second.after is None else second.after
        return ChunkMap(first.head, after, first.count + count + second.count)

    def count(self, text: str) -> int:
        if len(self.states) > MAX_STATES:
            self.reset()
        if len(self.words) > MAX_WORDS:
            self.words.clear()
        if self.added_pattern and (marks := self.added_pattern.findall(text)):
            return len(marks) + sum(self.count(part) for part in self.added_pattern.split(text) if part)
        maps = [self.chunk_map(text[i:i + CHUNK]) for i in range(0, len(text), CHUNK)]
        whole = reduce(self.compose, maps, ChunkMap("", self.start, 0))
        return whole.count


class ChunkMap(NamedTuple):
    """``head`` is replayed from the state before the chunk; then ``count`` tokens follow and ``after`` is reached.

    ``after`` is None if the chunk has no word end, so that all of it is head.
    """

    head: str
    after: State | None
    count: int


@cache
def compiled(path: str) -> Transducer:
    """The transducer of a tokenizer file, one per Python worker."""
    return Transducer(path)


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Adds the number of tokens of each text, as the tokenizer file gives them.

    A null text counts as empty and has none.  ``tokenizer`` must be readable on every executor.
    """

    @arrow_udf(LongType())
    def tokens(texts: pa.Array) -> pa.Array:
        machine = compiled(tokenizer)
        gc.disable()  # the growing tables hold no garbage, and looking for it takes a third of the time
        try:
            return pa.array([machine.count(t.as_py() or "") for t in texts], pa.int64())
        finally:
            gc.enable()

    return docs.withColumn(into, tokens(F.col(text)))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes, tokens and whether a document exceeds the context limit, for every document."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, tokenizer).select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
