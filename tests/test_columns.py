"""Labels, category folding, bins and month names."""

import datetime as dt

from fundcast.functions import columns as C


def test_label_and_prefix_rules(spark):
    df = spark.createDataFrame([("Fully Funded",), ("Expired",), ("Live",), (None,)], "s string")
    rows = df.where(~C.is_unresolved("s")).select(C.binary_label("s").alias("y")).collect()
    assert [r["y"] for r in rows] == [1, 0, 0]
    p = spark.createDataFrame([("Mr.",), ("Ms.",), ("Dr.",), ("Mx.",), (None,), ("Mrs.",)], "p string")
    got = p.select(C.collapse_categories("p").alias("c"), C.map_categories("p").alias("g")).collect()
    assert [r["c"] for r in got] == ["Mr.", "Ms.", "Dr.", "Teacher", "Teacher", "Mrs."]
    assert [r["g"] for r in got] == ["Male", "Female", "Unk", "Unk", "Unk", "Female"]


def test_right_closed_bins(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (11.0,), (12.0,), (22.0,), (None,)], "x double")
    got = [r["b"] for r in df.select(C.bin_numeric("x", [1, 11, 21]).alias("b")).collect()]
    assert got == [None, 0, 0, 1, None, None]
    low = [r["b"] for r in df.select(C.bin_numeric("x", [1, 11, 21], include_lowest=True).alias("b")).collect()]
    assert low[0] == 0
    assert len(C.log_edges(6.1, 10)) == 10 and abs(C.log_edges(6.1, 10)[-1] - 10 ** 6.1) < 1e-6


def test_month_abbr_is_english(spark):
    df = spark.createDataFrame([(dt.date(2017, m, 3),) for m in range(1, 13)], "d date")
    got = [r["m"] for r in df.select(C.month_abbr("d").alias("m")).collect()]
    assert got == list(C.MONTH_ABBR)


def test_seeded_hash_ignores_partitioning(spark):
    df = spark.range(200).selectExpr("cast(id as string) as k")
    a = {r["k"]: r["h"] for r in df.select("k", C.seeded_hash("k", 7, "x").alias("h")).collect()}
    b = {r["k"]: r["h"] for r in df.repartition(13).select("k", C.seeded_hash("k", 7, "x").alias("h")).collect()}
    assert a == b
    c = {r["k"]: r["h"] for r in df.select("k", C.seeded_hash("k", 8, "x").alias("h")).collect()}
    assert a != c
