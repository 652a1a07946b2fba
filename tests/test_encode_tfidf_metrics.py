"""Codes, scalers, TF-IDF and AUC on small hand-made rows."""

import math

import pytest
from pyspark.sql import functions as F

from fundcast.functions import text as X
from fundcast.operators import encode as E
from fundcast.operators import metrics as MT
from fundcast.operators import text_features as TF


def test_codes_follow_string_order(spark):
    df = spark.createDataFrame([(1, "Aug"), (2, "Apr"), (10, "Dec")], "n long, m string")
    d = {(r["column_name"], r["value"]): r["code"] for r in E.fit_label_dictionary(df, ["n", "m"]).collect()}
    assert (d[("n", "1")], d[("n", "10")], d[("n", "2")]) == (0, 1, 2)
    assert (d[("m", "Apr")], d[("m", "Aug")], d[("m", "Dec")]) == (0, 1, 2)


def test_decode_inverts_encode_and_unknown_code_fails(spark):
    df = spark.createDataFrame([("k1", "x"), ("k2", "y"), ("k3", "x")], "k string, c string")
    d = E.fit_label_dictionary(df, ["c"])
    coded = E.encode_long(df, "k", ["c"], d).select("k", "column_name", "code")
    back = {r["k"]: r["value"] for r in E.decode_long(coded, d).collect()}
    assert back == {"k1": "x", "k2": "y", "k3": "x"}
    bad = spark.createDataFrame([("k", "c", 7)], "k string, column_name string, code int")
    with pytest.raises(Exception):
        E.decode_long(bad, d).collect()


def test_scalers_population_deviation_and_constant(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    s = [(r["a"], r["b"]) for r in E.standard_scale(df, ["a", "b"]).orderBy("a").collect()]
    assert [round(a, 6) for a, _ in s] == [-1.224745, 0.0, 1.224745] and all(b == 0 for _, b in s)
    m = [(r["a"], r["b"]) for r in E.minmax_scale(df, ["a", "b"]).orderBy("a").collect()]
    assert m == [(0.0, 0.0), (0.5, 0.0), (1.0, 0.0)]


def test_tfidf_example(spark):
    docs = spark.createDataFrame([("d1", "aa bb"), ("d2", "aa"), ("d3", "aa cc"), ("d4", "")],
                                 "k string, t string").select("k", X.tokens("t").alias("toks"))
    fit = TF.fit_tfidf(docs, "toks", 10)
    idf = dict(zip(fit.terms, fit.idf))
    # Four documents (one empty): idf(aa) = ln(5/4) + 1.
    assert math.isclose(idf["aa"], math.log(5 / 4) + 1) and math.isclose(idf["bb"], math.log(5 / 2) + 1)
    three = docs.where("k != 'd4'")
    fit3 = TF.fit_tfidf(three, "toks", 10)
    assert [round(v, 6) for v in fit3.idf] == [1.0, 1.693147, 1.693147]
    long = TF.vector_long_form(TF.tfidf_vectors(three, "toks", fit3, "v"), "k", "v", fit3)
    got = {(r["k"], r["term"]): round(r["weight"], 4) for r in long.collect()}
    assert got == {("d1", "aa"): 0.5085, ("d1", "bb"): 0.861, ("d2", "aa"): 1.0,
                   ("d3", "aa"): 0.5085, ("d3", "cc"): 0.861}
    norms = long.groupBy("k").agg(F.sum(F.col("weight") ** 2).alias("s")).collect()
    assert all(math.isclose(r["s"], 1.0) for r in norms)


def test_vocabulary_ties_break_by_term(spark):
    docs = spark.createDataFrame([("a", ["zz", "yy", "xx", "xx"])], "k string, g array<string>")
    top = TF.top_terms(TF.term_statistics(docs, "g"), 2).orderBy("position").collect()
    assert [(r["term"], r["corpus_count"], r["position"]) for r in top] == [("xx", 2, 0), ("yy", 1, 1)]


def test_auc_example_and_missing_class(spark):
    df = spark.createDataFrame([("g", 0, 0.1), ("g", 0, 0.4), ("g", 1, 0.4), ("g", 1, 0.8), ("h", 1, 0.3)],
                               "g string, y int, s double")
    got = {r["g"]: r for r in MT.roc_auc(df, "y", "s", by=("g",)).collect()}
    assert got["g"]["auc"] == 0.875 and got["h"]["auc"] is None and got["h"]["positives"] == 1


def test_fits_outside_folds_equal_fits_of_the_other_rows(spark):
    from fundcast.operators.text_features import fit_tfidf, fit_tfidf_outside
    made = [(i % 3, [f"w{i * j % 11}" for j in range(i % 7)] + ["only"] * (i == 4)) for i in range(40)]
    docs = spark.createDataFrame([*made, (0, None)], "fold int, terms array<string>")
    assert fit_tfidf_outside(docs, "terms", 8, 3) == [fit_tfidf(docs.where(F.col("fold") != f), "terms", 8) for f in range(3)]
