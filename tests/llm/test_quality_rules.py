import re

from hirescope.llm import quality_rules as rules

GAP = re.compile(r"[\x20\x09-\x0D]+")


def direct_measures(text):
    """The measures by plain loops over the text."""
    text = text or ""
    words = [w for w in GAP.split(text) if w]
    lines = [x for x in text.split("\n") if GAP.sub("", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = set()
    for i, w in enumerate(windows):
        if windows.count(w) > 1:
            repeated.update(range(i, i + 8))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


TEXTS = [
    None, "", " \n\t ", "one", "a b c d e f g h", "a b c d e f g h " * 3, " x   y z", "x\x1cy\x0bz \U0001F600 é",
    "same line\nsame line\n\n \nother\nsame line", "a " * 50, "# * $ % & | < > #", "word " * 8 + "end",
    " ".join(f"w{i}" for i in range(40)) + " " + " ".join(f"w{i}" for i in range(5, 15)), "long" * 20000,
]
SCHEMA = "doc_id long, text string, lang string, source string, n_words string, doc string, kept int"


def table(spark, texts, lang="en", source="a"):
    return spark.createDataFrame([(i, t, lang, source, "x", "y", 3) for i, t in enumerate(texts)], SCHEMA)


def test_measures_equal_plain_loops(spark):
    got = {r.doc_id: tuple(r)[1:6] for r in rules.score_documents(table(spark, TEXTS)).collect()}
    assert got == {i: direct_measures(t) for i, t in enumerate(TEXTS)}


def test_base_rules_reject_short_and_repeated_texts(spark):
    texts = ["few words only", " ".join(f"w{i}" for i in range(30)), "a b c d e f g h " * 5]
    rows = {r.doc_id: r for r in rules.score_documents(table(spark, texts)).collect()}
    assert [rows[i].base_failed for i in range(3)] == [True, False, True]
    assert not rows[0].kept and not rows[2].kept


def test_fences_follow_the_group(spark):
    """A share of symbols that is normal in one source is an outlier in another."""
    plain = [" ".join(f"w{i}x{j}" for j in range(30)) for i in range(300)]
    coded = [" ".join(f"w{i}x{j}{'#' * (i % 3)}" for j in range(30)) for i in range(300)]
    odd = " ".join(f"o{j}##" for j in range(30))
    docs = table(spark, plain + [odd], source="prose").union(table(spark, coded + [odd], source="code"))
    kept = {(r.source, r.kept, r.doc_id == 300) for r in
            rules.keep_good(docs).selectExpr("doc_id", "source", "kept").collect()}
    assert ("code", 3, True) in kept and ("prose", 3, True) not in kept
    out = rules.keep_good(docs)
    assert out.columns == docs.columns and out.count() == 601


def test_null_groups_and_empty_table(spark):
    docs = table(spark, [" ".join(f"w{i}" for i in range(30))], lang=None, source=None)
    assert [r.kept for r in rules.score_documents(docs).collect()] == [True]
    assert rules.score_documents(docs.where("false")).count() == 0
    assert rules.keep_good(docs.where("false")).count() == 0


def test_junk_does_not_raise_its_own_fence(spark):
    """Two fifths of a source are made-up symbol noise."""
    texts = [" ".join(f"w{i}x{j}{'###' * (i % 5 < 2)}" for j in range(30)) for i in range(500)]
    kept = {r.doc_id for r in rules.score_documents(table(spark, texts)).where("kept").collect()}
    assert kept == {i for i in range(500) if i % 5 >= 2}


def test_a_rare_language_may_have_long_words(spark):
    common = table(spark, [" ".join(f"w{i}x{j}" for j in range(30)) for i in range(1000)])
    for count in (20, 199, 200):
        rare = table(spark, [" ".join(f"{'long' * 5}{i}x{j}" for j in range(30)) for i in range(count)], lang="rare", source="b")
        assert rules.keep_good(common.union(rare)).where("lang = 'rare'").count() == count
