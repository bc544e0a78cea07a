"""Reports answered from the counts that ``refresh_results`` keeps.

Each report equals the one over all baskets delivered so far, for any choice
of stores, but reads only stored counts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canasta.operators import distribution, summary
from canasta.operators.snapshot import document_from_counts
from canasta.session import materialize
from canasta.sources.store_files import filter_stores
from canasta.streaming.batch_tables import BatchTables
from canasta.streaming.deliveries import COUNTS, stored_counts


def top_products(spark: SparkSession, out: str, names: DataFrame, stores: Iterable[int] | None = None,
                 n: int = 10) -> DataFrame:
    """The ``n`` products with most units; ``names`` has their categories."""
    counts = filter_stores(stored_counts(spark, out, "store_product"), stores)
    return summary.labelled_top_products(counts.groupBy("product_id").agg(F.sum("unidades").alias("unidades")), names, n)


def top_customers(spark: SparkSession, out: str, stores: Iterable[int] | None = None, n: int = 10) -> DataFrame:
    """The ``n`` customers with most baskets."""
    counts = filter_stores(stored_counts(spark, out, "store_customer"), stores).groupBy("customer_id").agg(
        F.sum("transacciones").alias("transacciones"), F.sum("unidades").alias("unidades"))
    return summary.labelled_top_customers(counts, filter_stores(stored_counts(spark, out, "customer_product"), stores), n)


def daily_transactions(spark: SparkSession, out: str, stores: Iterable[int] | None = None) -> DataFrame:
    """Baskets per purchase date."""
    return filter_stores(stored_counts(spark, out, "store_day"), stores).groupBy(F.col("date").alias("fecha")).agg(
        F.sum("transacciones").alias("transacciones"))


def box_transactions_by_store(spark: SparkSession, out: str, stores: Iterable[int] | None = None) -> DataFrame:
    """Box statistics of baskets per customer in each store. Quartiles are
    exact: late lines have raised their customers' counts."""
    counts = filter_stores(stored_counts(spark, out, "store_customer"), stores)
    return distribution.box_customers_by_store(counts.withColumnRenamed("transacciones", "value"))


def result_document(spark: SparkSession, out: str, names: DataFrame) -> DataFrame:
    """The result document over all baskets counted so far."""
    per_day = stored_counts(spark, out, "store_day", "date").select(
        "date", F.col("transacciones").alias("b"), F.col("unidades").alias("u"))
    per_customer = stored_counts(spark, out, "store_customer", "customer_id").select(
        "customer_id", F.col("transacciones").alias("b"))
    per_product = materialize(stored_counts(spark, out, "store_product", "product_id").select(
        "product_id", F.col("unidades").alias("volumen")), "product-counts")
    return document_from_counts(materialize(per_day, "day-counts"), per_customer, per_product, names)


def _running(added: DataFrame, key: str, value: str) -> DataFrame:
    """Totals of each key after each day that adds to it, and the day before
    which they hold: (key, value, since, until). A key has a row a day at most."""
    by_day = Window.partitionBy(key).orderBy("delivered_on")
    return added.groupBy(key, "delivered_on").agg(F.sum(value).alias("added")).select(
        key, F.sum("added").over(by_day).alias("value"), F.col("delivered_on").alias("since"),
        F.lead("delivered_on").over(by_day).alias("until"))


def _on_each_day(running: DataFrame, days: DataFrame) -> DataFrame:
    """A row for each delivery day (corte) on which a total holds. There are
    as many days as the calendar has, so they are sent to every task."""
    holds = (F.col("corte") >= F.col("since")) & (F.col("until").isNull() | (F.col("corte") < F.col("until")))
    return running.join(F.broadcast(days.select(F.col("delivered_on").alias("corte"))), holds)


def _leaders(added: DataFrame, key: str, value: str, days: DataFrame, n: int) -> DataFrame:
    """The ``n`` keys with the greatest totals on each delivery day.

    Totals never fall, so the n-th greatest total of a day's changed keys is
    a bar for all later days. Only totals that clear the bar of their first day
    can be among the leaders and are spread over the days they hold."""
    running = materialize(_running(added, key, value), f"running-{key}")
    best = Window.partitionBy("since").orderBy(F.desc("value"), key)
    nth = running.select("since", "value", F.row_number().over(best).alias("place")).where(f"place <= {n}").where(
        f"place = {n}").select("since", F.col("value").alias("nth"))
    bars = days.join(nth, F.col("delivered_on") == F.col("since"), "left").select(
        F.col("delivered_on").alias("since"), F.max("nth").over(Window.orderBy("delivered_on")).alias("bar"))
    near = running.join(bars, "since").where(F.col("value") >= F.coalesce("bar", F.lit(0)))
    ranked = Window.partitionBy("corte").orderBy(F.desc("value"), key)
    return _on_each_day(near, days).withColumn("rank", F.row_number().over(ranked)).where(f"rank <= {n}")


def results_history(spark: SparkSession, out: str, stores: Iterable[int] | None = None, n: int = 10) -> DataFrame:
    """What the reports said at the end of each day that delivered baskets:
    (corte, section, item, rank, value).

    Sections are kpis (total_unidades, total_transacciones), top_productos and
    top_clientes (``n`` each, by units and by baskets, ties by smaller id) and
    dias (baskets per purchase date). ``stores`` limits all of them."""
    def added(name: str) -> DataFrame:
        return filter_stores(BatchTables(spark, out, {name: COUNTS[name]}).read(name), stores)

    by_day = materialize(added("store_day").groupBy("delivered_on", "date").agg(
        F.sum("transacciones").alias("transacciones"), F.sum("unidades").alias("unidades")), "counts-by-delivery-day")
    days = by_day.select("delivered_on").distinct()

    def section(name: str, rows: DataFrame, item: str, rank: str | None = None) -> DataFrame:
        return rows.select("corte", F.lit(name).alias("section"), F.col(item).cast("string").alias("item"),
                           (F.col(rank) if rank else F.lit(None)).cast("int").alias("rank"), "value")

    totals = by_day.select("delivered_on", F.inline(F.array(
        F.struct(F.lit("total_unidades").alias("item"), F.col("unidades").alias("added")),
        F.struct(F.lit("total_transacciones").alias("item"), F.col("transacciones").alias("added")))))
    return (section("kpis", _on_each_day(_running(totals, "item", "added"), days), "item")
            .unionByName(section("top_productos", _leaders(added("store_product"), "product_id", "unidades", days, n),
                                 "product_id", "rank"))
            .unionByName(section("top_clientes", _leaders(added("store_customer"), "customer_id", "transacciones", days, n),
                                 "customer_id", "rank"))
            .unionByName(section("dias", _on_each_day(_running(by_day, "date", "transacciones"), days), "date")))
