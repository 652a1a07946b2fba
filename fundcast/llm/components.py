"""Connected components of a link table, by alternating stars.

Each step rewires links toward the smallest neighbour: first those to larger
nodes, then those to smaller ones. The number of links never grows, and after
a few steps every node links straight to the smallest node of its component.
Links stay distributed; a checkpoint after each step cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.sources.storage import cut_lineage


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to, for every node that has a link.

    Links have no direction; repeated links and links of a node to itself change
    nothing. Nodes that are null are left out.
    """
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links = cut_lineage(links.where("high > low").distinct())
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        lowest = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("root"))
        links = both.join(lowest, "high").where("low > high").select(F.col("low").alias("high"), F.col("root").alias("low")).distinct()
        lowest = links.groupBy("high").agg(F.min("low").alias("root"))
        rewired = links.join(lowest, "high")
        links = cut_lineage(rewired.select(F.inline(F.array(F.struct("high", F.col("root").alias("low")), F.struct(F.col("low").alias("high"), F.col("root").alias("low")))))
                            .where("high > low").distinct())
        now = _state(links)
        if now == state:
            break
        state = now
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(roots)


def _state(links: DataFrame) -> tuple:
    """Equal for equal link tables."""
    hashed = F.xxhash64("high", "low")
    return tuple(links.agg(F.count("*"), F.bit_xor(hashed), F.sum(F.shiftright(hashed, 20))).first())
