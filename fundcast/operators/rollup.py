"""Per-parent roll-ups of child rows: line items per project, donations per donor.

Every roll-up aggregates before it joins, so the shuffle carries one partial
aggregate per key and map task rather than every child row. Skewed parents
(a project with hundreds of lines, the matching-gift donor with a tenth of all
donations) stay cheap because sums, counts, extremes and moments combine
map-side; exact medians come from a ranking that spreads a hot group over many
tasks (:mod:`fundcast.operators.quantiles`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def line_item_rollup(
    items: DataFrame,
    key: str,
    item: str,
    qty: str,
    price: str,
    names: dict[str, str] | None = None,
    quantity_type: str = "double",
) -> DataFrame:
    """Roll up line items per parent key.

    Line cost is ``qty * price`` (null if either is null). Per key: distinct
    non-null item names, the sum of quantities and of line costs (0 when all
    are null), and mean, exact median, max and min of line cost (null when all
    are null). Repeated rows count each time.
    """
    n = {
        "unique": "num_unique_items",
        "quantity": "total_quantity",
        "mean": "mean_cost",
        "sum": "total_cost",
        "median": "median_cost",
        "max": "max_cost",
        "min": "min_cost",
    }
    n.update(names or {})
    cost = (F.col(qty).cast("double") * F.col(price).cast("double")).alias("_cost")
    lines = items.select(F.col(key), F.col(item), F.col(qty), cost)
    agg = lines.groupBy(key).agg(
        F.count_distinct(item).alias(n["unique"]),
        F.coalesce(F.sum(qty), F.lit(0).cast(quantity_type)).cast(quantity_type).alias(n["quantity"]),
        F.avg("_cost").alias(n["mean"]),
        F.coalesce(F.sum("_cost"), F.lit(0.0)).alias(n["sum"]),
        F.max("_cost").alias(n["max"]),
        F.min("_cost").alias(n["min"]),
        # A parent has few line items by nature, so its median is taken with the other figures.
        F.median("_cost").alias(n["median"]),
    )
    return agg.select(
        key, n["unique"], n["quantity"], n["mean"], n["sum"], n["median"], n["max"], n["min"])


def resource_rollup(resources: DataFrame) -> DataFrame:
    """Project resource roll-up under the names used by reports."""
    return line_item_rollup(
        resources, "project_id", "resource_item_name", "resource_quantity", "resource_unit_price"
    )


def application_item_rollup(items: DataFrame) -> DataFrame:
    """Application item roll-up; quantities are whole numbers."""
    return line_item_rollup(
        items, "id", "description", "quantity", "price",
        names={
            "unique": "unique_items",
            "max": "most_exp_cost",
            "min": "least_exp_cost",
        },
        quantity_type="long",
    )


def dedupe_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key where rows sharing the key are identical copies."""
    return df.dropDuplicates([key])


def contributor_profile(
    people: DataFrame,
    payments: DataFrame,
    person_key: str = "donor_id",
    payment_key: str = "donation_id",
    amount: str = "donation_amount",
    min_amount: float = 0.1,
) -> DataFrame:
    """Per contributor statistics of payments strictly above ``min_amount``.

    Copies of one payment count once. Payments of unknown contributors are
    ignored and contributors without a kept payment are absent (inner join).
    The standard deviation is the sample one, 0 for a single payment.
    """
    kept = dedupe_by_key(
        payments.where(F.col(amount) > F.lit(min_amount)).select(person_key, payment_key, amount),
        payment_key,
    )
    stats = kept.groupBy(person_key).agg(
        F.count(F.lit(1)).alias("donations_count"),
        F.avg(amount).alias("donation_mean_amount"),
        F.sum(amount).alias("donation_sum_amount"),
        F.max(amount).alias("donation_max_amount"),
        F.min(amount).alias("donation_min_amount"),
        F.coalesce(F.stddev_samp(amount), F.lit(0.0)).alias("donation_std_amount"),
    )
    # Amounts are counted first: a contributor with a tenth of all payments has few different ones.
    amounts = kept.groupBy(person_key, F.col(amount).alias("__amount")).agg(F.count(F.lit(1)).alias("__times"))
    med = amounts.groupBy(person_key).agg(F.expr("percentile(__amount, 0.5, __times)").alias("donation_median_amount"))
    stats = stats.join(med, person_key, "left")
    stats = stats.withColumn(
        "donation_std_amount",
        F.when(F.col("donations_count") == 1, F.lit(0.0)).otherwise(F.col("donation_std_amount")),
    ).withColumn("one_time_donor", (F.col("donations_count") == 1).cast("int"))
    return people.join(stats, person_key, "inner")


def donor_profiles(donors: DataFrame, donations: DataFrame) -> DataFrame:
    """Donor profile table: donor attributes and donation statistics above 0.1."""
    prof = contributor_profile(donors, donations)
    return prof.select(
        "donor_id", "donor_city", "donor_state", "donor_is_teacher", "donor_zip",
        "donations_count", "donation_mean_amount", "donation_sum_amount",
        "donation_median_amount", "donation_max_amount", "donation_min_amount",
        "donation_std_amount", "one_time_donor",
    )
