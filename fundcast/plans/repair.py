"""Fill gaps in resource lines from other lines for the same item.

``REPAIR_RESOURCE_LINES_SQL`` states the exact result in DuckDB SQL for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.operators import profile as P
from fundcast.operators.quantiles import exact_percentiles
from fundcast.sources.storage import cut_lineage, run_dir
from fundcast.sources.tables import SCHEMAS, read_tables

ITEM, VENDOR, QUANTITY, PRICE = "resource_item_name", "resource_vendor_name", "resource_quantity", "resource_unit_price"
LINES = [field.name for field in SCHEMAS["resources"].fields]


def repair(lines: DataFrame) -> DataFrame:
    """All lines with ``quantity_filled`` and ``price_filled``.

    A missing unit price becomes the median price of the item at the same vendor, or at any vendor if that
    one gives none; a missing quantity becomes the item's median quantity. Only given values count, so
    repairing repaired lines fills nothing. Complete lines take no part in the joins.
    """
    given = lines.where(F.col(ITEM).isNotNull())

    def medians(value: str, by: tuple[str, ...], name: str) -> DataFrame:
        rows = given.where(F.col(value).isNotNull() & F.col(by[-1]).isNotNull())
        return cut_lineage(exact_percentiles(rows.groupBy(*by, value).agg(F.count("*").alias("lines")), value, [0.5], [name], by, "lines"))

    gaps = F.col(QUANTITY).isNull() | F.col(PRICE).isNull()
    open_lines = lines.where(gaps)
    for value, by, name in ((PRICE, (ITEM, VENDOR), "own_price"), (PRICE, (ITEM,), "any_price"), (QUANTITY, (ITEM,), "any_quantity")):
        open_lines = open_lines.join(medians(value, by, name), [*by], "left")
    price, quantity = F.coalesce(PRICE, "own_price", "any_price"), F.coalesce(QUANTITY, "any_quantity")
    filled = open_lines.select(*[{PRICE: price, QUANTITY: quantity}.get(c, F.col(c)).alias(c) for c in LINES],
                               (F.col(QUANTITY).isNull() & quantity.isNotNull()).alias("quantity_filled"),
                               (F.col(PRICE).isNull() & price.isNotNull()).alias("price_filled"))
    return lines.where(~gaps).select(*LINES, F.lit(False).alias("quantity_filled"), F.lit(False).alias("price_filled")).unionByName(filled)


def repair_resource_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired resource lines, written as a table beside a report of the projects whose costs they leave open.

    The report counts projects whose stated cost exceeds their lines' cost by over 50 and over 100,
    before and after the repair.
    """
    t = read_tables(spark, data_dir, "resources", "projects")
    out = run_dir(spark, "repaired_resources")
    repair(t["resources"]).write.parquet(f"{out}/resources")
    repaired = spark.read.parquet(f"{out}/resources")
    stages = [P.reconcile_totals(t["projects"], lines, "project_id", "project_cost", QUANTITY, PRICE).agg(
        F.lit(name).alias("lines"), F.count_if("over_50").alias("over_50"), F.count_if("over_100").alias("over_100"))
        for name, lines in (("as given", t["resources"]), ("repaired", repaired))]
    stages[0].unionByName(stages[1]).write.parquet(f"{out}/open_costs")
    return repaired


REPAIR_RESOURCE_LINES_SQL = f"""
WITH own AS (SELECT {ITEM}, {VENDOR}, median({PRICE}) AS own_price FROM resources GROUP BY 1, 2),
every AS (SELECT {ITEM}, median({PRICE}) AS any_price, median({QUANTITY}) AS any_quantity FROM resources GROUP BY 1)
SELECT project_id, r.{ITEM}, coalesce({QUANTITY}, any_quantity) AS {QUANTITY}, coalesce({PRICE}, own_price, any_price) AS {PRICE}, r.{VENDOR},
       {QUANTITY} IS NULL AND any_quantity IS NOT NULL AS quantity_filled, {PRICE} IS NULL AND coalesce(own_price, any_price) IS NOT NULL AS price_filled
FROM resources r LEFT JOIN own o ON r.{ITEM} = o.{ITEM} AND r.{VENDOR} = o.{VENDOR} LEFT JOIN every e ON r.{ITEM} = e.{ITEM}
"""
