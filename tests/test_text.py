"""Text cleaning, tokens, n-grams and tags on small hand-made rows."""

from pyspark.sql import functions as F

from fundcast.functions import text as X

CASES = [
    ("My students DON'T have hands-on kits!", "dont handson kits", "hands on kits"),
    ("We read.<!--DONOTREMOVEESSAYDIVIDER-->This helps", "read helps", "read donotremoveessaydivider helps"),
    ("So I'm sure we're fine, isn't it?", "im sure were fine isnt", "i'm sure fine"),
    ("café_bar 3D", "cafébar 3d", "café bar 3d"),
    ("", "", ""),
    (None, None, None),
]


def test_clean_and_scrub(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "t string")
    got = df.select(X.clean_text("t").alias("c"), X.scrub_text("t").alias("s")).collect()
    assert [(r["c"], r["s"]) for r in got] == [(c[1], c[2]) for c in CASES]


def test_clean_without_markers_keeps_divider_text(spark):
    df = spark.createDataFrame([("We read.<!--DONOTREMOVEESSAYDIVIDER-->This helps",)], "t string")
    assert df.select(X.clean_text("t", markers=()).alias("c")).first()["c"] == \
        "readdonotremoveessaydividerthis helps"


def test_tokens_and_ngrams(spark):
    df = spark.createDataFrame([("a bb ccc dd e",), ("x",), (None,)], "t string")
    toks = df.select(X.tokens("t").alias("t"))
    rows = toks.select(X.ngram_range(F.col("t"), 3).alias("g")).collect()
    assert rows[0]["g"] == ["bb", "ccc", "dd", "bb ccc", "ccc dd", "bb ccc dd"]
    assert rows[1]["g"] == []


def test_split_tags_trims_unicode_space_and_counts_repeats(spark):
    # Odd spacing made up for the test: tab, no-break space, empty piece, repeat.
    df = spark.createDataFrame([("A,\tB\u00a0, A,,",), (None,), ("B, A",)], "t string")
    got = df.select(X.split_tags("t").alias("tags"), X.tag_counts(X.split_tags("t")).alias("c")).collect()
    assert got[0]["tags"] == ["A", "B", "A"]
    assert sorted((r["tag"], r["count"]) for r in got[0]["c"]) == [("A", 2), ("B", 1)]
    assert got[1]["tags"] is None
    assert sorted(got[2]["tags"]) == ["A", "B"]


def test_terms_are_made_from_tokens_found_once(spark):
    assert str(X.ngram_range(X.tokens("essay"), 2)).count("regexp_extract_all") == 1
    rows = spark.createDataFrame([("aa bb cc",), ("aa",), ("",), (None,)], "essay string")
    found = [r[0] for r in rows.select(X.ngram_range(X.tokens("essay"), 2)).collect()]
    assert found == [["aa", "bb", "cc", "aa bb", "bb cc"], ["aa"], [], None]
