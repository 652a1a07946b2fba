"""Near duplicates by SimHash: fingerprints that differ in few bits.

Fingerprints are embedded as the number of set bits in each 4-bit segment. The
Manhattan distance of two such vectors never exceeds the bit distance, so a
grid over the vectors finds every candidate: each fingerprint enters its own
cell and the cells one step away, and two within distance 2 meet in one.
Those that met are verified exactly: two fingerprints are within two bits if and
only if they share a midpoint, a value at most one bit from both. A midpoint lies
in a cell that both have entered, so each cell where fingerprints met is searched
for its own midpoints, four at most for each fingerprint. Neither step lists the
pairs of a group.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fundcast.llm.components import components
from fundcast.llm.udf import list_udf
from fundcast.sources.storage import cut_lineage

SEED = 42
SHINGLE = 3
#: Hashes whose bits are counted at once, so a very long text needs no more memory.
AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 without a word.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and a
    bit is set where more than half of the shingles' hashes have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle)], strict=False)) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=SEED), shingles), np.uint64, count)
    ones = sum(np.unpackbits(hashes[i : i + AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
               for i in range(0, count, AT_ONCE))
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def segment_counts(value: Column) -> Column:
    """Set bits of each 4-bit segment, packed as the sixteen hexadecimal digits of a long."""
    counts = [F.shiftleft(F.bit_count(F.shiftright(value, at).bitwiseAND(F.lit(15))).cast("long"), at) for at in range(0, 64, 4)]
    return reduce(lambda a, b: a.bitwiseOR(b), counts)


def cells(counts: Column) -> Column:
    """The cell of a vector of segment counts and all cells one step away."""
    near = [counts]
    for at in range(0, 64, 4):
        count = F.shiftright(counts, at).bitwiseAND(F.lit(15))
        near += [F.when(count < 4, counts + F.lit(1 << at)), F.when(count > 0, counts - F.lit(1 << at))]
    return F.array_compact(F.array(*near))


def midpoints(entered: DataFrame) -> DataFrame:
    """``middle``: for each ``fp`` and a ``cell`` that it entered, the values in that cell at most one bit from it."""
    steps = entered.withColumn("counts", segment_counts(F.col("fp"))).select("fp", "cell", "counts", F.abs(F.col("cell") - F.col("counts")).alias("step"))
    changeable = F.when(F.col("cell") > F.col("counts"), F.bitwise_not("fp")).otherwise(F.col("fp"))
    flips = steps.select("fp", "step", changeable.alias("changeable")).select(
        "fp", "step", F.explode(F.array_distinct(F.array(*[F.shiftleft("step", bit).bitwiseAND(F.col("changeable")) for bit in range(4)]))).alias("flip"))
    return flips.where("flip != 0 OR step = 0").select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("middle"))


def close_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of ``fp`` that differ in one or two bits.

    Values around a midpoint are linked to the smallest of them, 64 links at most.
    """
    counts = prints.select("fp", segment_counts(F.col("fp")).alias("counts"))
    grid = counts.select("fp", F.explode(cells(F.col("counts"))).alias("cell"))
    met = grid.groupBy("cell").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low < high").select("cell")
    middle = midpoints(grid.join(met, "cell", "left_semi"))
    around = middle.groupBy("middle").agg(F.sort_array(F.collect_set("fp")).alias("fps")).where(F.size("fps") > 1)
    return around.select(F.col("fps")[0].alias("a"), F.explode(F.expr("slice(fps, 2, size(fps) - 1)")).alias("b")).distinct()


def _prints(text: Column, shingle: int) -> Column:
    return list_udf(lambda: partial(fingerprint, shingle=shingle), "long")(text)


def _components(prints: DataFrame) -> DataFrame:
    """``fp``, ``root`` (one value for each group) and ``component_id`` of the fingerprints in ``id``, ``fp``."""
    distinct = cut_lineage(prints.groupBy("fp").agg(F.min("id").alias("first")))
    roots = components(close_links(distinct))
    grouped = distinct.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    return cut_lineage(grouped.join(smallest, "root").select("fp", "root", "component_id"))


def simhash_groups(docs: DataFrame, shingle: int = SHINGLE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per input row: the id column, ``fp`` (signed 64-bit fingerprint) and ``component_id``.

    Rows link where fingerprints differ in at most two bits; ``component_id`` is the
    smallest id reachable over links, the own included. Texts without a word have
    fingerprint 0 and link like any other. Null ids are ignored by the minimum.
    """
    prints = cut_lineage(docs.select(F.col(id_col).alias("id"), _prints(F.col(text_col), shingle).alias("fp")))
    return prints.join(_components(prints), "fp").select(F.col("id").alias(id_col), "fp", "component_id")


def keep_one(docs: DataFrame, shingle: int = SHINGLE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, one row with the smallest id stays."""
    hashed = docs.withColumn("__fp", _prints(F.col(text_col), shingle))
    groups = _components(cut_lineage(hashed.select(F.col(id_col).alias("id"), F.col("__fp").alias("fp"))))
    groups = groups.select(F.col("fp").alias("__fp"), F.col("root").alias("__root"), F.col("component_id").alias("__first"))
    first = hashed.join(groups, "__fp").where(F.col(id_col).eqNullSafe(F.col("__first")))
    return first.dropDuplicates(["__root"]).select(*docs.columns)
