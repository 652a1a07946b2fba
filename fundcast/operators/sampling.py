"""Seeded, partition-independent samples, splits and fold assignments.

Randomness comes from a salted 64-bit hash of each row's key
(:func:`fundcast.functions.columns.seeded_hash`), so the same seed gives the
same rows whatever the partitioning or row order.

Exact ranks (the first tenth, exactly ``n`` removed rows, folds whose sizes
differ by at most one) need a global position. A global window would run on a
single task, so :func:`global_positions` range-partitions the rows on the full
(unique) order, counts rows per range, turns the small count table into
offsets, and adds each row's index inside its range. A hot value cannot
overload one task because the order includes the unique key. The ranged rows
are checkpointed once, so the counts and the indexes come from the same
materialised data even when the input's row order is not reproducible (as
after a shuffle).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundcast.functions.columns import seeded_hash
from fundcast.sources.storage import cut_lineage


def global_positions(df: DataFrame, order: Sequence[Column], pos_col: str = "position",
                     num_partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in a total order.

    ``order`` must be total (end with a unique key) for positions to be
    reproducible; with ties, tied rows may swap positions between runs.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                           .withColumn("__pid", F.spark_partition_id())
                           .withColumn("__mid", F.monotonically_increasing_id()))
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__cnt"),
                                         F.min("__mid").alias("__first"))
    offsets = counts.withColumn(
        "__offset", F.sum("__cnt").over(Window.orderBy("__pid")) - F.col("__cnt"))
    # One row per range partition: bounded by ``n``.
    joined = ranged.join(F.broadcast(offsets.select("__pid", "__offset", "__first")), "__pid")
    pos = F.col("__offset") + (F.col("__mid") - F.col("__first")) + F.lit(1)
    return joined.withColumn(pos_col, pos.cast("long")).drop("__pid", "__mid", "__first", "__offset")


def head_sample(df: DataFrame, order: Sequence[str], fraction: float = 0.1,
                n: int | None = None) -> DataFrame:
    """The first ``n`` rows, or ``floor(N * fraction)``, in a total order (not random)."""
    ranked = global_positions(df, [F.col(c).asc() for c in order])
    if n is None:
        total = df.count()
        n = int(total * fraction)
    return ranked.where(F.col("position") <= F.lit(n))


def undersample_class(df: DataFrame, key: str, label: str, value: int, drop_n: int,
                      seed: int) -> DataFrame:
    """Remove exactly ``drop_n`` rows of one class, chosen by a seeded hash.

    Fails, before writing anything, if the class has fewer rows.
    """
    h = seeded_hash(key, seed, "undersample")
    cls = df.where(F.col(label) == F.lit(value)).select(key, h.alias("__h"))
    have = cls.count()
    if have < drop_n:
        raise ValueError(f"cannot remove {drop_n} rows of class {value}: only {have} exist")
    ranked = global_positions(cls, [F.col("__h").asc(), F.col(key).asc()])
    dropped = ranked.where(F.col("position") <= F.lit(drop_n)).select(key)
    return df.join(dropped, key, "left_anti")


def hash_split(df: DataFrame, key: str, seed: int, test: float = 0.25) -> DataFrame:
    """Approximate split without a shuffle: ``split`` is 'test' where the hash falls below ``test``."""
    u = F.pmod(seeded_hash(key, seed, "split"), F.lit(1_000_000)).cast("double") / F.lit(1_000_000.0)
    return df.withColumn("split", F.when(u < F.lit(test), "test").otherwise("train"))


def exact_split(df: DataFrame, key: str, seed: int, test: float = 0.25) -> DataFrame:
    """Exact-share split: the ``round(N * test)`` rows with the smallest hash are 'test'."""
    total = df.count()
    n_test = int(round(total * test))
    h = seeded_hash(key, seed, "split")
    ranked = global_positions(df.withColumn("__h", h), [F.col("__h").asc(), F.col(key).asc()])
    return ranked.withColumn(
        "split", F.when(F.col("position") <= F.lit(n_test), "test").otherwise("train")
    ).drop("__h", "position")


def kfold_assign(df: DataFrame, key: str, k: int = 5, repeats: int = 1, seed: int = 42) -> DataFrame:
    """Unstratified folds; within each repeat the fold sizes differ by at most one."""
    rep = df.select(key, F.explode(F.sequence(F.lit(1), F.lit(repeats))).alias("repeat"))
    rep = rep.withColumn("__h", F.xxhash64(F.lit(f"kfold:{seed}"), F.col("repeat"), F.col(key)))
    ranked = positions_within(rep, ["repeat"], [F.col("__h").asc(), F.col(key).asc()])
    return ranked.select(key, F.col("repeat").cast("int"),
                         F.pmod(F.col("position") - 1, F.lit(k)).cast("int").alias("fold"))


def stratified_kfold_assign(df: DataFrame, key: str, label: str, k: int = 5,
                            seed: int = 42) -> DataFrame:
    """Folds that keep the class ratio: within each label, fold sizes differ by at most one."""
    h = seeded_hash(key, seed, "stratified")
    ranked = positions_within(df.select(key, label, h.alias("__h")), [label],
                              [F.col("__h").asc(), F.col(key).asc()])
    return ranked.select(key, label, F.pmod(F.col("position") - 1, F.lit(k)).cast("int").alias("fold"))


def positions_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """1-based position inside each group, from one global ordering.

    Group starts come from a per-group count (one row per group), so no
    window runs over a whole group. There should be few groups, such as labels.
    """
    ranked = global_positions(df, [*[F.col(g).asc() for g in groups], *order], "__gpos")
    starts = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("__n"))
    starts = starts.withColumn(
        "__start", F.sum("__n").over(Window.orderBy(*[F.col(g).asc() for g in groups])) - F.col("__n"))
    # One row per group; without the hint all rows of a large group would meet in one task.
    return (ranked.join(F.broadcast(starts.select(*groups, "__start")), list(groups))
                  .withColumn("position", F.col("__gpos") - F.col("__start"))
                  .drop("__gpos", "__start"))


def class_weights(df: DataFrame, label: str, mode: str = "balanced", factor: float = 2.0) -> DataFrame:
    """Per-row training weight: 'balanced' gives label 1 the weight n0/n1, 'fixed' gives it ``factor``."""
    if mode == "fixed":
        w = F.when(F.col(label) == 1, F.lit(float(factor))).otherwise(F.lit(1.0))
        return df.withColumn("weight", w)
    if mode != "balanced":
        raise ValueError(f"unknown weighting mode {mode!r}")
    counts = df.agg(F.count_if(F.col(label) == 0).alias("__n0"),
                    F.count_if(F.col(label) == 1).alias("__n1"))
    # A single row of class counts.
    out = df.join(F.broadcast(counts), how="cross")
    w = F.when(F.col(label) == 1, F.col("__n0") / F.col("__n1")).otherwise(F.lit(1.0))
    return out.withColumn("weight", w.cast("double")).drop("__n0", "__n1")


def running_sum_before(df: DataFrame, groups: Sequence[str], order: Sequence[Column], weight: str,
                       out_col: str = "running_before", num_partitions: int | None = None) -> DataFrame:
    """Sum of ``weight`` over the earlier rows of each group, in a total order.

    Rows are range-partitioned on ``groups + order``; a running sum runs inside
    each range partition, and each (partition, group) segment adds the totals
    of the same group in earlier partitions. No task sees more than one range
    partition, or more than one row per partition and group.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    full = [*[F.col(g).asc_nulls_first() for g in groups], *order]
    ranged = cut_lineage(df.repartitionByRange(n, *full).sortWithinPartitions(*full)
                           .withColumn("__pid", F.spark_partition_id())
                           .withColumn("__mid", F.monotonically_increasing_id()))
    inside = Window.partitionBy("__pid", *groups).orderBy("__mid") \
        .rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("__local", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    totals = ranged.groupBy("__pid", *groups).agg(F.sum(weight).alias("__seg"))
    earlier = Window.partitionBy(*groups).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__off", F.coalesce(F.sum("__seg").over(earlier), F.lit(0)))
    keys = ["__pid", *groups]
    cond = None
    o = offsets.select(*[F.col(k).alias(f"__o_{k}") for k in keys], "__off")
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__o_{k}"))
        cond = c if cond is None else cond & c
    out = local.join(o, cond).withColumn(out_col, F.col("__off") + F.col("__local"))
    return out.drop("__pid", "__mid", "__local", "__off", *[f"__o_{k}" for k in keys])
