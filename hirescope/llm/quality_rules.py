"""Quality rules whose thresholds follow each language and source.

A fixed cutoff ("reject if more than 5 % symbols") suits one kind of text and
hurts another.  Here every measure of a document is compared with an upper
fence taken from the documents of the same language and source: median, plus
seven times its distance from the first quartile, plus a slack that keeps
ordinary variation inside when a group hardly varies.  In a symmetric group this
is the third quartile plus three times the distance between the quartiles, but
nothing above the median counts, so junk cannot raise its own fence until it
makes up half of a group.  Quantiles come from KLL sketches, which merge:
sketches are made per (language, source).

The fewer documents a group has, the more the fence of its language counts, and
for a rare language that of everything; there is no size at which verdicts
switch.  A language's fence is never below its own, so long words are normal
where all texts have them.  Sources have no such floor: one that holds a single
document would always accept it.

Only built-in expressions are used.  Texts are measured once; the sketches and
the verdicts read the measures, which are a few numbers per document.

Defined results for odd input: a null text counts as empty and fails the word
count rule; null languages or sources form groups of their own; repeated rows
are measured one by one; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.session import shared_dir

SPACES = r"\x20\x09-\x0D"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: Documents that a group needs for its own fence to count as much as the broader one.
HALF_TRUST = 200
SPREAD = 7.0
#: Up to so many groups, of about 200 bytes each, the fences are broadcast and documents are not shuffled to meet them.
BROADCAST_GROUPS = 100_000
#: Measure and the slack added to its fence.
SLACK = {
    "symbol_share": 0.05,
    "capital_share": 0.15,
    "echo_share": 0.10,
    "dup_line_share": 0.50,
    "word_length": 3.0,
}


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the measures of ``text`` to each row, as one struct column ``measures``.

    The row itself is kept under the struct column ``doc``, so its columns may
    have any names.  Measures: n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words (words in 8-word windows that occur twice or more), and the
    shares the adaptive thresholds use.
    """
    words = F.array_remove(F.split("text", f"[{SPACES}]+"), "")
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(f"[^{SPACES}]"))
    staged = (
        docs.select(F.struct("*").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
        .select("doc", "text", words.alias("words"), lines.alias("lines"))
        .select(
            "doc",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        )
    )
    # Each step below is a projection of its own: a column that a lambda reads must be computed beforehand.
    n = F.size("hashes")
    windows = F.when(n >= WINDOW, F.transform(
        F.sequence(F.lit(1), n - WINDOW + 1), lambda i: F.xxhash64(F.slice("hashes", i, WINDOW))))
    staged = staged.withColumns({
        "windows": windows,
        "n_echo": F.when(n > 0, F.size(F.filter("hashes", lambda h, i: h == F.get("hashes", i - 1)))),
    }).drop("hashes")
    staged = staged.withColumn("placed", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))))).drop("windows")
    twice = F.filter("placed", lambda p, i: (p.w == F.get("placed", i - 1).w) | (p.w == F.get("placed", i + 1).w))
    staged = staged.withColumn("starts", F.when(F.size("placed") > 0, twice)).drop("placed")
    staged = staged.withColumn("starts", F.array_sort(F.transform("starts", lambda p: p.i)))
    covered = F.transform("starts", lambda s, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - s, F.lit(WINDOW))))
    repeats = F.when(F.size("starts") > 0, F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x))
    staged = staged.withColumn("n_repeat_words", F.coalesce(repeats, F.lit(0).cast("long")))

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.col(part) / F.when(F.col(whole) > 0, F.col(whole)), F.lit(0.0))

    return staged.select("doc", F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_capitals", "word_chars").alias("capital_share"),
        share("n_echo", "n_words").alias("echo_share"),
        share("n_dup_lines", "n_lines").alias("dup_line_share"),
        share("word_chars", "n_words").alias("word_length"),
    ).alias("measures"))


def base_failure(measures: str = "measures") -> Column:
    """The two rules that hold for every text: enough words, and not mostly repeated passages."""
    n = F.col(f"{measures}.n_words")
    return (n < MIN_WORDS) | (100 * F.col(f"{measures}.n_repeat_words") > MAX_REPEAT_PERCENT * n)


def fences(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """One row per language and source with the upper fence of every measure, as struct ``fence``.

    ``measured`` has the two group columns and ``measures``.  The rows shuffled
    are sketches of a few kilobytes per group, not documents.
    """
    names = list(SLACK)
    groups = measured.groupBy(F.col(lang).alias("lang"), F.col(source).alias("source")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.kll_sketch_agg_double(F.col(f"measures.{m}")).alias(m) for m in names])
    groups = groups.checkpoint(eager=True)
    by_lang = groups.groupBy("lang").agg(
        F.sum("n").alias("lang_n"), *[F.kll_merge_agg_double(m).alias(f"lang_{m}") for m in names])
    overall = groups.agg(*[F.kll_merge_agg_double(m).alias(f"all_{m}") for m in names])

    def fence(m: str) -> Column:
        def own(sketch: str) -> Column:
            low, middle = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5))
            return middle + SPREAD * (middle - low) + SLACK[m]

        def blend(narrow: Column, broad: Column, n: str) -> Column:
            return (F.col(n) * narrow + HALF_TRUST * broad) / (F.col(n) + HALF_TRUST)

        by_language = own(f"lang_{m}")
        by_language = F.greatest(by_language, blend(by_language, own(f"all_{m}"), "lang_n"))
        return blend(own(m), by_language, "n").alias(m)

    return (
        groups.alias("g").join(by_lang.alias("l"), F.col("g.lang").eqNullSafe(F.col("l.lang")))
        .crossJoin(F.broadcast(overall))  # one row
        .select("g.lang", "g.source", F.struct(*[fence(m) for m in names]).alias("fence"))
    )


def judge(measured: DataFrame, limits: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to measured rows, by the fences of their language and source."""
    limits = limits.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "fence")
    limits = limits.checkpoint(eager=True)
    if limits.count() <= BROADCAST_GROUPS:
        limits = F.broadcast(limits)
    joined = measured.join(
        limits, F.col(lang).eqNullSafe(F.col("_lang")) & F.col(source).eqNullSafe(F.col("_source")), "left")
    # One least() instead of a chain of conditions: a filter on it stays above the join as a whole,
    # where conditions on measures alone would be pushed down and measure the texts again.
    room = F.least(*[F.col(f"fence.{m}") - F.col(f"measures.{m}") for m in SLACK], F.when(base_failure(), -1.0))
    return joined.withColumns({
        "base_failed": base_failure(),
        "kept": room >= 0,
    }).drop("_lang", "_source", "fence")


def score_documents(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document: doc_id, the base measures, ``base_failed`` and ``kept``."""
    shared_dir(docs.sparkSession)
    measured = measure_texts(docs).select(
        F.col("doc.doc_id").alias("doc_id"), F.col("doc.lang").alias("lang"), F.col("doc.source").alias("source"),
        "measures").checkpoint(eager=True)
    return judge(measured, fences(measured)).select(
        "doc_id", "measures.n_words", "measures.word_chars", "measures.n_symbols", "measures.n_dup_lines",
        "measures.n_repeat_words", "base_failed", "kept")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules, with their own columns.

    Texts are measured twice, once for the fences and once to filter, which is
    cheaper than shuffling the texts to join them with their verdicts.
    """
    shared_dir(docs.sparkSession)
    measured = measure_texts(docs)
    limits = fences(measured.select(
        F.col("doc.lang").alias("lang"), F.col("doc.source").alias("source"), "measures"))
    return judge(measured, limits, "doc.lang", "doc.source").where("kept").select("doc.*")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality rules over the whole documents table."""
    return score_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
