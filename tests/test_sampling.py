"""Exact positions, samples, splits and folds: laws and brute-force checks."""

import pytest
from pyspark.sql import functions as F

from fundcast.operators import sampling as SM


def _keys(spark, n=503):
    return spark.range(n).select(F.format_string("k%04d", "id").alias("k"),
                                 (F.col("id") % 7 == 0).cast("int").alias("y"),
                                 (F.col("id") % 11).alias("v"))


def test_global_positions_match_brute_force_and_ignore_partitioning(spark):
    df = _keys(spark)
    got = {r["k"]: r["position"] for r in SM.global_positions(df, [F.col("v").asc(), F.col("k").asc()]).collect()}
    brute = sorted(df.collect(), key=lambda r: (r["v"], r["k"]))
    assert got == {r["k"]: i + 1 for i, r in enumerate(brute)}
    again = {r["k"]: r["position"] for r in SM.global_positions(
        df.repartition(17), [F.col("v").asc(), F.col("k").asc()], num_partitions=3).collect()}
    assert again == got


def test_head_sample_takes_first_tenth(spark):
    df = _keys(spark)
    got = SM.head_sample(df, ["v", "k"], fraction=0.1).collect()
    brute = sorted(df.collect(), key=lambda r: (r["v"], r["k"]))[:50]
    assert sorted(r["k"] for r in got) == sorted(r["k"] for r in brute)


def test_folds_sizes_and_repeats(spark):
    df = _keys(spark)
    folds = SM.kfold_assign(df, "k", k=5, repeats=2, seed=3)
    sizes = [r["count"] for r in folds.groupBy("repeat", "fold").count().collect()]
    assert len(sizes) == 10 and max(sizes) - min(sizes) <= 1
    assert folds.select("k", "repeat").distinct().count() == 2 * 503
    same = SM.kfold_assign(df.repartition(9), "k", k=5, repeats=2, seed=3)
    assert sorted(map(tuple, folds.collect())) == sorted(map(tuple, same.collect()))


def test_stratified_folds_keep_class_ratio(spark):
    df = _keys(spark)
    folds = SM.stratified_kfold_assign(df, "k", "y", k=5, seed=1)
    per = {}
    for r in folds.groupBy("y", "fold").count().collect():
        per.setdefault(r["y"], []).append(r["count"])
    assert all(max(v) - min(v) <= 1 for v in per.values())
    assert folds.count() == 503


def test_undersample_removes_exactly_and_fails_when_short(spark):
    df = _keys(spark)
    pos = df.where("y = 1").count()
    kept = SM.undersample_class(df, "k", "y", 1, 30, seed=5)
    assert kept.where("y = 1").count() == pos - 30 and kept.where("y = 0").count() == 503 - pos
    again = SM.undersample_class(df.repartition(7), "k", "y", 1, 30, seed=5)
    assert sorted(r["k"] for r in kept.collect()) == sorted(r["k"] for r in again.collect())
    with pytest.raises(ValueError):
        SM.undersample_class(df, "k", "y", 1, pos + 1, seed=5)


def test_exact_split_share_and_seed(spark):
    df = _keys(spark, 2000)
    a = SM.exact_split(df, "k", 11, 0.25)
    assert a.where("split = 'test'").count() == 500
    b = SM.exact_split(df, "k", 12, 0.25)
    assert {r["k"] for r in a.where("split = 'test'").collect()} != {r["k"] for r in b.where("split = 'test'").collect()}


def test_balanced_weights_equalise_classes(spark):
    df = _keys(spark)
    w = SM.class_weights(df, "y")
    tot = {r["y"]: r["s"] for r in w.groupBy("y").agg(F.sum("weight").alias("s")).collect()}
    assert abs(tot[0] - tot[1]) < 1e-9


def test_running_sum_before_matches_brute_force(spark):
    import random
    rng = random.Random(4)
    # A hot group, ties in the order column and a null group, made up for the test.
    rows = [(rng.choice(["hot"] * 6 + ["a", None]), rng.randint(0, 30), rng.randint(0, 5), i) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, s int, w int, i int")
    got = {r["i"]: r["before"] for r in SM.running_sum_before(
        df, ["g"], [F.col("s").asc(), F.col("i").asc()], "w", "before", num_partitions=7).collect()}
    for g, s, w, i in rows:
        expect = sum(w2 for g2, s2, w2, i2 in rows if g2 == g and (s2, i2) < (s, i))
        assert got[i] == expect
