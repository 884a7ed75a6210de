from datetime import datetime

from hirescope.llm.url_filters import judge_captures

DAY = [datetime(2024, 1, d) for d in range(1, 31)]


def test_verdicts_follow_the_list_at_fetch_time(spark):
    changes = spark.createDataFrame([
        ("bad.example", "add", DAY[5]), ("bad.example", "add", DAY[6]), ("bad.example", "remove", DAY[10]),
        ("bad.example", "add", DAY[20]), ("bad.example", "add", DAY[20]), ("site.example/Private", "add", DAY[0]),
        ("same.example", "add", DAY[3]), ("same.example", "remove", DAY[3]), ("gone.example", "remove", DAY[1]),
        (None, "add", DAY[1]), ("late.example", "add", None),
    ], "entry string, action string, changed_at timestamp")
    cases = [
        ("https://bad.example/x", DAY[4], None), ("https://bad.example/x", DAY[5], "bad.example"),
        ("http://user@WWW.Bad.Example:80/?q", DAY[9], "bad.example"), ("https://bad.example/x", DAY[10], None),
        ("https://bad.example", DAY[25], "bad.example"), ("https://notbad.example/", DAY[25], None),
        ("https://site.example/private/a.html?x", DAY[1], "site.example/private"), ("https://site.example/", DAY[1], None),
        ("https://site.example/privately", DAY[1], None), ("https://same.example/", DAY[3], "same.example"),
        ("https://gone.example/", DAY[9], None), ("https://late.example/", DAY[9], None),
        (None, DAY[9], None), ("https://bad.example/x", None, None), ("no address", DAY[9], None), ("", DAY[9], None),
    ]
    rows = [(i, *case) for i, case in enumerate(cases * 2)]
    captures = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, want string")
    captures = captures.selectExpr("*", "1 as entry", "2 as active")
    got = judge_captures(captures, changes).collect()
    assert len(got) == len(rows)
    assert [(r.page_id, r.blocked_by) for r in got if r.blocked_by != r.want] == []
    assert all(r.blocked == (r.want is not None) for r in got)


def test_empty_tables(spark):
    changes = spark.createDataFrame([], "entry string, action string, changed_at timestamp")
    captures = spark.createDataFrame([("https://a.example/", DAY[0])], "url string, fetched_at timestamp")
    assert [r.blocked for r in judge_captures(captures, changes).collect()] == [False]
    assert judge_captures(captures.where("false"), changes).count() == 0
