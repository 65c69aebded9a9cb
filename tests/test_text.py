from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from postlens.functions import text
from tests import models

TOKEN_CASES = [
    ("Hi #NYC @Bob http://t.co/x ok", ["hi", "#nyc", "@bob", "ok"]),
    ("HTTP://T.CO/x", ["http", "t", "co", "x"]),
    ("don't café", ["don", "t", "caf"]),
    ("@a_b a@b.com", ["@a", "b", "a@b", "com"]),
    ("http://a\u00a0next", ["next"]),
    ("http://a\u001fnext", ["next"]),
    ("xhttpy http z", ["x", "http", "z"]),
    ("\u0130s \u212a", ["i", "s", "k"]),
    ("", []),
]

YEAR_CASES = [
    ("1984", [("", "1984", "")]),
    ("1984 1985", [("", "1984", " 1985")]),
    ("1984, 1985", [("", "1984", ", 1985"), ("1984, ", "1985", "")]),
    ("1984 1985 1986", [("", "1984", " 1985 1986"), ("1984 1985 ", "1986", "")]),
    ("1914-1918", [("", "1914", "-1918")]),
    ("1499 2000 1980s _1984 \u00e91984 1984\u00b2 19845", []),
    ("$1500.00", [("$", "1500", ".00")]),
    ("a\n1999\n", [("a\n", "1999", "\n")]),
    ("e\u03011984", [("e\u0301", "1984", "")]),
    ("\U0001F600" * 40 + "1776" + "\U0001F600" * 40, [("\U0001F600" * 30, "1776", "\U0001F600" * 30)]),
]


def _tokens(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    rows = df.select("i", text.tokens(F.col("s")).alias("t")).collect()
    return {r.i: r.t for r in rows}


def _years(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    rows = df.select("i", text.year_matches(F.col("s")).alias("m")).collect()
    return {r.i: [tuple(x) for x in (r.m or [])] for r in rows}


def test_token_golden_cases(spark):
    got = _tokens(spark, [c for c, _ in TOKEN_CASES])
    for i, (_, expected) in enumerate(TOKEN_CASES):
        assert got[i] == expected, TOKEN_CASES[i][0]


def test_null_text_gives_no_tokens(spark):
    assert _tokens(spark, [None])[0] is None


def test_year_golden_cases(spark):
    got = _years(spark, [c for c, _ in YEAR_CASES])
    for i, (_, expected) in enumerate(YEAR_CASES):
        assert got[i] == expected, YEAR_CASES[i][0]


def test_code_points(spark):
    df = spark.createDataFrame([("\U0001F600",), ("e\u0301",), ("a ",), ("",)], "s string")
    assert [r.n for r in df.select(text.code_points(F.col("s")).alias("n")).collect()] == [1, 2, 2, 0]


def test_link_hosts(spark):
    df = spark.createDataFrame([("see HTTPS://Ex.COM/a?b http://x.org:80 xhttp://no.com http:///empty https://q.io?x",)],
                               "s string")
    assert df.select(text.link_hosts(F.col("s")).alias("h")).first().h == ["ex.com", "x.org", "q.io"]


def test_normalize_place(spark):
    df = spark.createDataFrame([("  New \t York ",), ("new york",), ("\u00a0",)], "s string")
    assert [r.n for r in df.select(text.normalize_place(F.col("s")).alias("n")).collect()] == ["new york", "new york", ""]


alphabet = st.sampled_from(list("abcXYZ019#@_ -.,'\n\t:/h t p s") + ["http", "http://", "1984", "1776 ", "\u00e9",
                                                                       "\u00a0", "\u001f", "\U0001F600", "\u0130"])
texts = st.lists(alphabet, max_size=25).map("".join)


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=20))
def test_tokens_match_python_model(spark, values):
    got = _tokens(spark, values)
    for i, v in enumerate(values):
        assert got[i] == models.tokens(v), v


@settings(max_examples=15, deadline=None)
@given(st.lists(texts, min_size=1, max_size=30))
def test_tag_and_mention_regexes_equal_token_filters(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    rows = df.select("i", text.hashtags_in(F.col("s")).alias("h"), text.mentions_in(F.col("s")).alias("m"),
                     text.hashtags(text.tokens(F.col("s"))).alias("h2"),
                     text.mentions(text.tokens(F.col("s"))).alias("m2")).collect()
    for r in rows:
        assert r.h == r.h2 and r.m == r.m2, values[r.i]
        toks = models.tokens(values[r.i])
        assert r.h == [t for t in toks if t.startswith("#") and len(t) > 1], values[r.i]


place_alphabet = st.sampled_from(["New", "york", " ", "  ", "\t", "\n", "\u00a0", "\u2003", "\u001c", "İ", "ΑΣ", ",", "TX"])
place_texts = st.lists(place_alphabet, max_size=10).map("".join)


@settings(max_examples=15, deadline=None)
@given(st.lists(place_texts, min_size=1, max_size=30))
def test_normalize_place_matches_python_model(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    for r in df.select("i", text.normalize_place(F.col("s")).alias("n")).collect():
        assert r.n == models.normalize_place(values[r.i]), values[r.i]


link_alphabet = st.sampled_from(["http://", "HTTPS://", "https://", "Ex.COM", "a", "/", "?q", "#f", ":80", " ", "\u00a0",
                                  "\u001f", "x", "http", "İ", "\U0001F600"])
link_texts = st.lists(link_alphabet, max_size=12).map("".join)


@settings(max_examples=15, deadline=None)
@given(st.lists(link_texts, min_size=1, max_size=30))
def test_link_hosts_match_python_model(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    for r in df.select("i", text.link_hosts(F.col("s")).alias("h")).collect():
        assert r.h == models.link_hosts(values[r.i]), values[r.i]


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=20))
def test_years_match_python_model(spark, values):
    got = _years(spark, values)
    for i, v in enumerate(values):
        assert got[i] == models.years(v), v
