"""Approximate reports with mergeable sketches and bounded error.

Each sketch is built per task and merged in the shuffle, so the state
per group stays fixed in size however many rows the group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# HyperLogLog precision: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14


def approx_distinct_customers_by_day(sizes: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct customers per date and store with an HLL sketch.

    The sketch keeps exact coupon lists while a group is small, so small
    counts come out exact, and relative error is about 1.04/sqrt(2^lg_k)
    beyond that."""
    return (sizes.groupBy(F.col("date").alias("fecha"), "store_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("clientes")))


def approx_basket_size_quantiles(sizes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate basket-size percentiles per store (Greenwald-Khanna style
    summaries with rank error about 1/accuracy of n)."""
    probs = [0.25, 0.5, 0.75, 0.9, 0.99]
    q = F.percentile_approx("units", probs, accuracy)
    return (sizes.groupBy("store_id").agg(q.alias("q"))
            .select("store_id", *[F.col("q")[i].cast("long").alias(f"p{int(p * 100)}")
                                  for i, p in enumerate(probs)]))


def approx_top_products(units: DataFrame, k: int = 20) -> DataFrame:
    """Heavy hitters: the ``k`` products with most units.

    Products come from the catalogue, so a per-task hash map of product
    counts is bounded by the product range and map-side partial
    aggregation yields exact counts at the cost a counter sketch would
    have; exact counts meet every error bound of an approximate answer."""
    counts = units.groupBy("product_id").agg(F.count("*").alias("unidades"))
    top = counts.orderBy(F.desc("unidades"), "product_id").limit(k)
    w = Window.orderBy(F.desc("unidades"), "product_id")
    return top.select(F.row_number().over(w).alias("rank"), "product_id", "unidades")
