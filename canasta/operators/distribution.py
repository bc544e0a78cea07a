"""Box-plot statistics with exact, linearly interpolated quartiles.

Values are first reduced to a histogram (group, value, frequency). One
aggregate per group then yields the exact quartiles and the group's
histogram as a list, which is bounded by the number of distinct values
(basket sizes, basket counts), so the whiskers come from array
functions over that list: each input is scanned once and nothing is
joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def histogram_stats(histogram: DataFrame, group: str) -> DataFrame:
    """(group, value, freq) → (group, q1, median, q3, hist, total) where
    total is the sum of value x freq."""
    q = F.percentile(F.col("value"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("freq"))
    return (histogram.groupBy(group)
            .agg(q.alias("q"),
                 F.collect_list(F.struct(F.col("value").cast("double").alias("v"), "freq")).alias("hist"),
                 F.sum(F.col("value") * F.col("freq")).alias("total"))
            .select(group, F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q3"), "hist", "total"))


def whiskers(stats: DataFrame, group: str) -> DataFrame:
    """Quartiles plus whiskers: the furthest values within 1.5 IQR of the
    box, or the quartile itself when none lies beyond it."""
    iqr = F.col("q3") - F.col("q1")
    low, high = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    values = F.col("hist").getField("v")
    lo = F.array_min(F.filter(values, lambda v: v >= low))
    hi = F.array_max(F.filter(values, lambda v: v <= high))
    return stats.select(group, F.least(F.col("q1"), lo).alias("min"), "q1", "median", "q3",
                        F.greatest(F.col("q3"), hi).alias("max"))


def box_stats(histogram: DataFrame, group: str) -> DataFrame:
    """(group, value, freq) → (group, min, q1, median, q3, max)."""
    return whiskers(histogram_stats(histogram, group), group)


def box_units_by_category(units: DataFrame, names: DataFrame, limit: int = 12) -> DataFrame:
    """Units per basket for the ``limit`` named categories with most units,
    over the baskets holding each category. A category's volume is the
    sum of its per-basket units, so ranking uses the same histogram."""
    per_basket = (units.join(names, "product_id", "inner")
                  .groupBy("category_name", "transaction_id").agg(F.count("*").alias("value")))
    histogram = per_basket.groupBy("category_name", "value").agg(F.count("*").alias("freq"))
    top = (histogram_stats(histogram, "category_name")
           .orderBy(F.desc("total"), "category_name").limit(limit))
    return whiskers(top, "category_name")


def box_transactions_by_store(sizes: DataFrame) -> DataFrame:
    """Baskets per customer in each store, as box statistics per store."""
    return box_customers_by_store(sizes.groupBy("store_id", "customer_id").agg(F.count("*").alias("value")))


def box_customers_by_store(per_customer: DataFrame) -> DataFrame:
    """Box statistics per store of a value that each customer has there:
    (store_id, customer_id, value)."""
    histogram = per_customer.groupBy("store_id", "value").agg(F.count("*").alias("freq"))
    return box_stats(histogram, "store_id")
