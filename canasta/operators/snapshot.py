"""Assemble the result document: KPIs, top products, top customers,
category volumes and the daily series, as one row of nested columns.

Each section is a bounded list (ten entries, the catalogue's category
names, the period's days), gathered by a one-row aggregate; the sections
are combined with scalar subqueries, never a cartesian product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canasta.functions.cleaning import UNCATEGORIZED, digits_to_long, parse_iso_date, trim_space
from canasta.session import materialize


def _ranked_list(df: DataFrame, order: list[Column], fields: list[Column]) -> Column:
    w = Window.orderBy(*order)
    ranked = df.select(F.row_number().over(w).alias("_rank"), *fields)
    names = [f for f in ranked.columns if f != "_rank"]
    collected = ranked.agg(F.sort_array(F.collect_list(F.struct("_rank", *names))).alias("l"))
    return collected.select(
        F.transform("l", lambda e: F.struct(*[e[n].alias(n) for n in names]))).scalar()


def shared_counts(sizes: DataFrame, units: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What all sections are built from: baskets (b) and units (u) per date
    and per customer, and units per product. Each input is read once; the
    counts are written, since several sections read them."""
    counts = materialize(sizes.groupingSets([["date"], ["customer_id"]], "date", "customer_id").agg(
        F.count("*").alias("b"), F.sum("units").alias("u")), "date-and-customer-counts")
    products = materialize(units.groupBy("product_id").agg(F.count("*").alias("volumen")), "product-counts")
    days = counts.where(F.col("date").isNotNull()).drop("customer_id")
    return days, counts.where(F.col("customer_id").isNotNull()).drop("date"), products


def category_volumes(per_product: DataFrame, names: DataFrame) -> DataFrame:
    """Units per category name from units per product, uncategorised included."""
    return (per_product.join(names, "product_id", "left")
            .groupBy(F.coalesce("category_name", F.lit(UNCATEGORIZED)).alias("category_name"))
            .agg(F.sum("volumen").alias("volumen")))


def snapshot_document(sizes: DataFrame, units: DataFrame, names: DataFrame, n: int = 10) -> DataFrame:
    """One row with the five sections of the result document."""
    return document_from_counts(*shared_counts(sizes, units), names, n)


def document_from_counts(per_day: DataFrame, per_customer: DataFrame, per_product: DataFrame, names: DataFrame,
                         n: int = 10) -> DataFrame:
    """The result document from written counts, as shared_counts() returns them."""
    spark = per_day.sparkSession
    kpis = per_day.agg(F.struct(F.coalesce(F.sum("u"), F.lit(0)).cast("long").alias("total_unidades_vendidas"),
                               F.coalesce(F.sum("b"), F.lit(0)).cast("long").alias("total_transacciones"))
                      ).scalar()
    products = per_product.orderBy(F.desc("volumen"), "product_id").limit(n)
    top_products = _ranked_list(products, [F.desc("volumen"), F.col("product_id")],
                                [F.col("product_id").cast("string").alias("product_id"), F.col("volumen")])
    customers = (per_customer.select("customer_id", F.col("b").alias("compras"))
                 .orderBy(F.desc("compras"), "customer_id").limit(n))
    top_customers = _ranked_list(customers, [F.desc("compras"), F.col("customer_id")],
                                 [F.col("customer_id").cast("string").alias("customer_id"), F.col("compras")])
    categories = _ranked_list(category_volumes(per_product, names), [F.desc("volumen"), F.col("category_name")],
                              [F.col("category_name").alias("categoria"), F.col("volumen")])
    days = _ranked_list(per_day, [F.col("date")],
                        [F.date_format("date", "yyyy-MM-dd").alias("fecha"), F.col("b").alias("transacciones")])
    return spark.range(1).select(
        kpis.alias("kpis"), top_products.alias("top_10_productos"),
        top_customers.alias("top_10_clientes"), categories.alias("categorias_rentables"),
        days.alias("linea_tiempo_dias"))


def reconcile_results(figures: DataFrame, sizes: DataFrame, units: DataFrame, names: DataFrame) -> DataFrame:
    """Compare a published document's figures, flattened into (section, item,
    value), with the baskets: (section, item, published, actual, difference).

    Items keep their spelling; they are compared as ids, dates or trimmed
    names. An item without baskets has actual 0. Dates and category names
    that have baskets but are not published follow with null figures."""
    per_day, per_customer, per_product = shared_counts(sizes, units)

    def actual(rows: DataFrame, section: str, key: str | Column, value: str) -> DataFrame:
        key = F.col(key) if isinstance(key, str) else key
        return rows.select(F.lit(section).alias("section"), key.cast("string").alias("key"),
                           F.coalesce(value, F.lit(0)).cast("long").alias("actual"))

    totals = per_day.agg(F.sum("b").alias("b"), F.sum("u").alias("u"))
    parts = [actual(totals, "kpis", F.lit("total_unidades"), "u"),
             actual(totals, "kpis", F.lit("total_transacciones"), "b"),
             actual(per_product, "top_productos", "product_id", "volumen"),
             actual(per_customer, "top_clientes", "customer_id", "b"),
             actual(category_volumes(per_product, names), "categorias", "category_name", "volumen"),
             actual(per_day, "dias", "date", "b")]
    counted = parts[0]
    for part in parts[1:]:
        counted = counted.unionByName(part)

    section, item = F.col("section"), F.col("item")
    key = (F.when(section.isin("top_productos", "top_clientes"), digits_to_long(trim_space(item)).cast("string"))
           .when(section == "dias", parse_iso_date(item).cast("string")).otherwise(trim_space(item)))
    published = figures.where((section != "kpis") | F.col("value").isNotNull()).select(
        "section", key.alias("key"), "item", F.col("value").alias("published"), F.lit(True).alias("listed"))
    return (published.join(counted, ["section", "key"], "full")
            .where(F.col("listed") | (section.isin("categorias", "dias") & (F.col("actual") > 0)))
            .select("section", F.when(F.col("listed"), F.col("item")).otherwise(F.col("key")).alias("item"), "published",
                    F.when(F.col("listed"), F.coalesce("actual", F.lit(0))).otherwise(F.col("actual")).alias("actual"))
            .withColumn("difference", F.col("actual") - F.col("published")))
