"""Near duplicates among embedding vectors by cross-polytope hashing.

A vector is rotated by three rounds of random signs and a fast Hadamard
transform; its hash is the axis it then lies closest to, with the sign. A bucket
joins the hashes of three rotations, so that it stays small as the table grows.
Each vector also enters the buckets of its second-best axes, so close vectors meet
even where a rotation parts them. Pairs that met are verified by their cosine in
double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundcast.llm.components import components
from fundcast.sources.storage import cut_lineage

TABLES = 8
ROTATIONS = 3
#: For each probe, whether it takes the best axis (0) or the second-best (1) of each rotation.
PROBES = tuple(product((0, 1), repeat=ROTATIONS))
SEED = 7


@cache
def _signs(size: int) -> np.ndarray:
    return np.random.default_rng((SEED, size)).choice([-1.0, 1.0], (TABLES * ROTATIONS, 3, size))


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Flip signs and apply a fast Hadamard transform, once per row of ``signs``."""
    count, size = vectors.shape
    for flips in signs:
        vectors = vectors * flips
        width = 1
        while width < size:
            halves = vectors.reshape(count, -1, 2, width)
            vectors = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2).reshape(count, size)
            width *= 2
    return vectors


def buckets(vectors: np.ndarray) -> np.ndarray:
    """The buckets of each row, one for each table and probe."""
    count, dims = vectors.shape
    size = 1 << max(2, (dims - 1).bit_length())
    padded = np.zeros((count, size))
    padded[:, :dims] = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    best = []
    for signs in _signs(size):
        turned = rotate(padded, signs)
        axes = np.argsort(-np.abs(turned), axis=1)[:, :2]
        best.append(2 * axes + (np.take_along_axis(turned, axes, axis=1) < 0))
    found = []
    for table, probe in product(range(TABLES), PROBES):
        bucket = np.full(count, table)
        for rotation, choice in enumerate(probe, ROTATIONS * table):
            bucket = bucket * 2 * size + best[rotation][:, choice]
        found.append(bucket)
    return np.stack(found, axis=1)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _buckets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for vectors in batches:
        sizes, out = vectors.map(len), pd.Series(index=vectors.index, dtype=object)
        for size in sizes.unique():
            rows = sizes.index[sizes == size]
            out.loc[rows] = pd.Series([*buckets(np.stack(vectors[rows].to_numpy()).astype(float))], index=rows)
        yield out


@F.pandas_udf(T.DoubleType())
def _cosine(left: pd.Series, right: pd.Series) -> pd.Series:
    if left.empty:
        return pd.Series(dtype=float)
    pairs = ((np.asarray(x, float), np.asarray(y, float)) for x, y in zip(left, right, strict=True))
    return pd.Series([float(x @ y / np.sqrt((x @ x) * (y @ y))) for x, y in pairs])


def near_duplicates(vectors: DataFrame, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                    group_col: str = "label") -> DataFrame:
    """Per vector: ``n_links``, the others linked to it, ``component_id`` and ``kept``.

    Two vectors of one group link where their cosine is at least ``least``. Rows with
    a null group, or a vector that is null, empty, zero or holds null or non-finite
    components, link with nothing. Equal vectors are compared once, however many
    there are. ``component_id`` is the smallest id reachable over links, and ``kept``
    is true for that row.
    """
    usable = F.col("group").isNotNull() & F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                                                     & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"), F.col(vector_col).alias("vector"))
    rows = rows.withColumn("content", F.when(usable, F.sha2(F.concat_ws(",", F.col("group").cast("string"), F.col("vector").cast("array<string>")), 256)))
    distinct = rows.where("content IS NOT NULL").groupBy("content").agg(
        F.min("id").alias("first"), F.count("*").alias("copies"), F.any_value("group").alias("group"), F.any_value("vector").alias("vector"))
    distinct = cut_lineage(distinct.withColumn("node", F.monotonically_increasing_id()))

    hashed = distinct.select("node", "group", F.size("vector").alias("dims"), F.explode(_buckets("vector")).alias("bucket"))
    keys = ["group", "dims", "bucket"]
    met = hashed.withColumnRenamed("node", "a").join(hashed.withColumnRenamed("node", "b"), keys).where("a < b").select("a", "b").distinct()
    sides = distinct.select("node", "vector")
    pairs = met.join(sides.toDF("a", "x"), "a").join(sides.toDF("b", "y"), "b")
    links = cut_lineage(pairs.where(_cosine("x", "y") >= least).select("a", "b"))

    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    linked = both.join(distinct.select(F.col("node").alias("b"), "copies"), "b").groupBy("a").agg(F.sum("copies").alias("others"))
    nodes = distinct.join(linked, F.col("node") == F.col("a"), "left").join(components(links), "node", "left")
    nodes = nodes.select("content", "first", F.coalesce("root", "node").alias("root"), (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    smallest = nodes.groupBy("root").agg(F.min("first").alias("component_id"))
    found = nodes.join(smallest, "root").select("content", "n_links", "component_id")

    # Rows that can't link stay out of the join, where they would share one key.
    alone = rows.where("content IS NULL").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    out = rows.where("content IS NOT NULL").join(found, "content").select("id", "n_links", "component_id").unionByName(alone)
    return out.select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
