"""License notices in texts, found by an exact set-similarity join with notice templates.

Every text is cut into overlapping blocks of words, so that a passage as long as the
longest template always lies whole in one of them.  A block matches a template
when it holds at least the template's share of its different words.  The join never
compares all blocks with all templates:

* words are ordered from rare to common, by the number of texts that hold them;
* of a template's t words, c must occur in the block, so one of its t - c + 1 rarest
  ones must: blocks without any such word are not even built (prefix filter);
* a block with fewer than c template words is dropped (length filter);
* a pair is compared at its first common word only, and only if enough words
  follow there on both sides (positional filter).

Short phrases are templates of their own that must occur in full; a pair that passes
is then searched for the places where the phrase's words stand one after another.
Only built-in expressions are used.

Defined results for odd input: a null text has no words; long texts are read whole, in
blocks; repeated rows and rows that repeat an id are judged one by one; an empty table
gives an empty result.  Other columns of the table play no part.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLOCK_STEP = 64
CONTAINMENT = 0.8


class Template(NamedTuple):
    """Words to find; a phrase must stand there word by word, a notice to the share ``CONTAINMENT``."""

    label: str
    text: str
    phrase: bool = False


PHRASES = (
    Template("mit", "mit license", True),
    Template("apache", "apache license", True),
    Template("gpl", "general public license", True),
)
NOTICES = (
    Template("mit", "released under the mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("apache", "licensed under the apache license version 2 0"),
    Template("gpl", "this work is licensed under the gnu general public license version 3"),
    Template("gpl", "this program is free software you can redistribute it and or modify it"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license"),
    Template("cc-by", "licensed under cc by 4 0"),
    Template("cc-by-nc", "licensed under cc by nc 4 0"),
    Template("cc-by-sa", "licensed under cc by sa 4 0"),
    Template("creative-commons", "this work is licensed under a creative commons attribution license"),
)


def words_of(text: str) -> Column:
    """The words of a text, with A to Z in lower case."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def literal(words: Sequence[str]) -> Column:
    return F.array(*[F.lit(w) for w in words]).cast("array<string>")


def rare_to_common(texts: DataFrame, vocabulary: Sequence[str]) -> list[str]:
    """The vocabulary, ordered by the number of texts that hold each word."""
    held = texts.select(F.explode(F.array_intersect(words_of("text"), literal(vocabulary))).alias("word"))
    counts = {r["word"]: r["n"] for r in held.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


class Probe(NamedTuple):
    """A template under one word of its prefix: the word's place among the template's ordered words."""

    word: str
    place: int
    template: Template
    words: list[str]
    needed: int


def template_prefixes(templates: Sequence[Template], order: Sequence[str], containment: float) -> list[Probe]:
    """Every template under each of the rare words of which a matching block must hold one."""
    rank = {w: i for i, w in enumerate(order)}
    probes = []
    for t in templates:
        words = sorted(set(t.text.split()), key=rank.__getitem__)
        needed = len(words) if t.phrase else ceil(containment * len(words) - 1e-9)
        probes += [Probe(w, i, t, words, needed) for i, w in enumerate(words[:len(words) - needed + 1])]
    return probes


def probe_table(spark: SparkSession, probes: Sequence[Probe]) -> DataFrame:
    """The prefixes as a table that the JVM builds itself."""
    return spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(p.word).alias("word"), F.lit(p.place).alias("place"), F.lit(p.template.label).alias("label"),
                 F.lit(p.template.phrase).alias("phrase"), literal(p.template.text.split()).alias("in_order"),
                 literal(p.words).alias("template"), F.lit(p.needed).alias("needed"))
        for p in probes])))


def places_of(phrase: str, words: str, within: int) -> Column:
    """Positions below ``within`` where the phrase stands in ``words``, word by word."""
    starts = F.sequence(F.lit(0), F.least(F.lit(within), F.size(words)) - 1)
    return F.filter(starts, lambda i: F.slice(words, i + 1, F.size(phrase)) == F.col(phrase))


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text",
         templates: Sequence[Template] = PHRASES + NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """One row per text: key, n_words, and ``found``, an array with one element per matching block and template.

    Elements hold ``label``, ``phrase``, ``share`` (of the template's words that the block
    holds) and ``places`` (where a phrase starts, in words from the text's start).
    """
    spark = docs.sparkSession
    vocabulary = sorted({w for t in templates for w in t.text.split()})
    order = rare_to_common(docs.select(F.col(text).alias("text")), vocabulary)
    probes = template_prefixes(templates, order, containment)
    prefixes = literal(sorted({p.word for p in probes}))
    reach = BLOCK_STEP + max(len(t.text.split()) for t in templates) - 1

    read = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), words_of(text).alias("words"))
    starts = F.sequence(F.lit(0), F.size("words") - 1, F.lit(BLOCK_STEP))
    cut = F.transform(starts, lambda s: F.struct(s.alias("start"), F.slice("words", s + 1, reach).alias("words")))
    blocks = read.select(
        "row", "key", F.size("words").cast("long").alias("n_words"),
        F.explode_outer(F.when(F.arrays_overlap("words", prefixes), cut)).alias("block"))
    ordered = blocks.withColumn("held", F.array_intersect(literal(order), F.col("block.words")))
    asked = ordered.select("*", F.explode_outer(F.array_intersect("held", prefixes)).alias("word"))

    # One row per word of a template's prefix, so its size is that of the templates.
    pairs = asked.join(F.broadcast(probe_table(spark, probes)), "word", "left")
    after = F.size("held") - F.array_position("held", F.col("word"))
    may_match = (
        (F.size("held") >= F.col("needed"))
        & (F.least(after, F.size("template") - 1 - F.col("place")) + 1 >= F.col("needed")))
    pairs = pairs.withColumn("common", F.when(may_match, F.array_intersect("held", "template")))
    matches = (F.get("common", F.lit(0)) == F.col("word")) & (F.size("common") >= F.col("needed"))
    pairs = pairs.withColumn("matches", matches).withColumn("places", F.when(
        F.col("matches") & F.col("phrase"), F.transform(
            places_of("in_order", "block.words", BLOCK_STEP), lambda i: i + F.col("block.start"))))
    found = F.when(F.col("matches") & (~F.col("phrase") | (F.size("places") > 0)), F.struct(
        "label", "phrase", (F.size("common") / F.size("template")).alias("share"), "places"))
    return pairs.select("row", "key", "n_words", found.alias("found")).groupBy("row", "key", "n_words").agg(
        F.collect_list("found").alias("found")).drop("row")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = scan(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    phrases = F.filter("found", lambda f: f.phrase)
    places = F.flatten(F.transform(phrases, lambda f: f.places))

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda f: f.label))), ",")

    return found.select(
        F.col("key").alias("doc_id"), "n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda f: f.share)), F.lit(0.0)).alias("score"))
