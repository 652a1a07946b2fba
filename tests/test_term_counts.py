"""Terms counted inside a row."""

from collections import Counter

from pyspark.sql import functions as F

from fundcast.functions.text import term_counts


def test_counts_equal_plain_counting(spark):
    rows = [(0, ["b", "a", "b"]), (1, []), (2, None), (3, ["x"]), (4, ["z"] * 3000 + ["é", "z"])]
    got = spark.createDataFrame(rows, "i int, t array<string>").select("i", term_counts(F.col("t")).alias("c")).collect()
    assert {r["i"]: [tuple(c) for c in r["c"]] for r in got} == {i: sorted(Counter(t or []).items()) for i, t in rows}
