"""Headline KPIs, rankings and basket-level counts.

Transactions are counted on baskets and units on the product lists, so
category joins never inflate them. Reports that only need counts use
basket sizes and never explode the product lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canasta.functions import calendar
from canasta.functions.cleaning import ratio
from canasta.session import materialize
from canasta.sources.catalog import product_labels
from canasta.sources.store_files import units_from_baskets


def _basket_figures() -> list[Column]:
    """Figures that need only basket sizes, so no unit is exploded for them."""
    size = F.size("product_ids")
    return [F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("total_unidades"),
            F.count("*").alias("total_transacciones"),
            F.count_distinct(F.when(size > 0, F.col("customer_id"))).alias("clientes_unicos"),
            F.count_distinct(F.when(size > 0, F.col("store_id"))).alias("tiendas")]


def _kpi_columns(products: Column) -> list[Column | str]:
    per_basket = F.bround(ratio(F.col("total_unidades"), F.col("total_transacciones")), 1)
    return ["total_unidades", "total_transacciones", "clientes_unicos", products.alias("productos_distintos"),
            "tiendas", F.coalesce(per_basket, F.lit(0.0)).alias("promedio_productos_por_transaccion")]


def kpis(baskets: DataFrame) -> DataFrame:
    """Exactly one row: units, baskets (empty ones included), distinct
    customers, products and stores among units, and units per basket to
    one decimal (half-to-even). No baskets gives zeros."""
    products = units_from_baskets(baskets.select("product_ids")).agg(F.count_distinct("product_id")).scalar()
    return baskets.agg(*_basket_figures()).select(*_kpi_columns(products))


def joined_unit_rows(units: DataFrame, links: DataFrame) -> DataFrame:
    """Units left-joined to the raw bridge rows, duplicates and unknown
    categories included: one row per unit and bridge row. Counting these
    rows reproduces totals taken after the category join, which overstate
    units when a product has several bridge rows."""
    return units.join(links.select("product_id"), "product_id", "left")


def kpis_after_join(baskets: DataFrame, units: DataFrame, links: DataFrame) -> DataFrame:
    """The headline KPIs with units counted after the category join."""
    inflated = joined_unit_rows(units, links).agg(F.count("*").alias("u"))
    plain = kpis(baskets)
    u = inflated.scalar()
    return plain.select(
        u.alias("total_unidades"), "total_transacciones", "clientes_unicos", "productos_distintos",
        "tiendas",
        F.coalesce(F.bround(ratio(u, F.col("total_transacciones")), 1), F.lit(0.0))
        .alias("promedio_productos_por_transaccion"))


def kpis_by_store(baskets: DataFrame) -> DataFrame:
    """The headline KPIs for each store with baskets."""
    products = (units_from_baskets(baskets.select("store_id", "product_ids")).groupBy("store_id")
                .agg(F.count_distinct("product_id").alias("products")))
    return (baskets.groupBy("store_id").agg(*_basket_figures()).join(products, "store_id", "left")
            .select("store_id", *_kpi_columns(F.coalesce("products", F.lit(0)).cast("long"))))


def kpis_by_store_month(sizes: DataFrame) -> DataFrame:
    """Baskets, units, distinct customers among units and units per basket
    for each store and calendar month."""
    counted = (sizes.groupBy("store_id", F.trunc("date", "month").alias("mes"))
               .agg(F.count("*").alias("transacciones"), F.sum("units").alias("unidades"),
                    F.count_distinct(F.when(F.col("units") > 0, F.col("customer_id")))
                    .alias("clientes_unicos")))
    return counted.select(
        "store_id", "mes", "transacciones", "unidades", "clientes_unicos",
        F.coalesce(F.bround(ratio(F.col("unidades"), F.col("transacciones")), 1), F.lit(0.0))
        .alias("promedio_productos_por_transaccion"))


def product_units(units: DataFrame, *keys: str) -> DataFrame:
    """Units per product (and extra keys); partial aggregation runs map-side."""
    return units.groupBy(*keys, "product_id").agg(F.count("*").alias("unidades"))


def top_products(units: DataFrame, names: DataFrame, n: int = 10,
                 links: DataFrame | None = None) -> DataFrame:
    """Top ``n`` products by units, ties by smaller id, with a category label.

    The ranking is a distributed top-k (TakeOrderedAndProject); labels are
    built for the ``n`` winners only. With ``links``, units are counted
    after the join to the raw bridge rows instead (see joined_unit_rows)."""
    return labelled_top_products(product_units(joined_unit_rows(units, links) if links is not None else units), names, n)


def labelled_top_products(per_product: DataFrame, names: DataFrame, n: int = 10) -> DataFrame:
    """The same ranking from units per product (product_id, unidades)."""
    top = per_product.select("product_id", "unidades").orderBy(F.desc("unidades"), "product_id").limit(n)
    labelled = top.join(product_labels(top, names), "product_id", "left")
    w = Window.orderBy(F.desc("unidades"), "product_id")
    return labelled.select(
        F.row_number().over(w).alias("rank"), "product_id", "category_name",
        F.format_string("Prod. %d (%s)", F.col("product_id"), F.col("category_name")).alias("label"),
        "unidades")


def top_customers(sizes: DataFrame, units: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` customers by baskets, ties by smaller id, with units and
    distinct products. Distinct products are counted for the winners only,
    which are written first, since two steps read them."""
    return labelled_top_customers(sizes.groupBy("customer_id").agg(
        F.count("*").alias("transacciones"), F.sum("units").alias("unidades")), units, n)


def labelled_top_customers(per_customer: DataFrame, units: DataFrame, n: int = 10) -> DataFrame:
    """The same ranking from baskets and units per customer; ``units`` may be
    any rows that hold each product a customer has bought."""
    top = materialize(per_customer.orderBy(F.desc("transacciones"), "customer_id").limit(n), "top-customers")
    distinct_products = (units.join(top.select("customer_id"), "customer_id", "left_semi")
                         .groupBy("customer_id")
                         .agg(F.count_distinct("product_id").alias("productos_distintos")))
    w = Window.orderBy(F.desc("transacciones"), "customer_id")
    return (top.join(distinct_products, "customer_id", "left")
            .select(F.row_number().over(w).alias("rank"), "customer_id",
                    F.concat(F.lit("Cliente "), F.col("customer_id").cast("string")).alias("label"),
                    "transacciones", "unidades",
                    F.coalesce("productos_distintos", F.lit(0)).cast("long")
                    .alias("productos_distintos")))


def top_products_by_store(units: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` products by units in each store, ties by smaller id."""
    counts = product_units(units, "store_id")
    w = Window.partitionBy("store_id").orderBy(F.desc("unidades"), "product_id")
    return (counts.select("*", F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= n)
            .select("store_id", "rank", "product_id", "unidades"))


def list_stores(sizes: DataFrame) -> DataFrame:
    """Distinct stores among baskets."""
    return sizes.select("store_id").distinct()


def daily_transactions(sizes: DataFrame) -> DataFrame:
    """Baskets per purchase date; sums to the KPI transaction total."""
    return sizes.groupBy(F.col("date").alias("fecha")).agg(F.count("*").alias("transacciones"))


def product_quantities(baskets: DataFrame, *keys: str) -> DataFrame:
    """(keys, product_id, quantity): one row per basket and product in it. A
    basket is one row, so its units are counted there, without a shuffle."""
    # The outer explode keeps the optimizer from parsing each list again for a filter.
    once = (baskets.select(*keys, "product_ids", F.explode_outer(F.array_distinct("product_ids")).alias("product_id"))
            .where(F.col("product_id").isNotNull()))
    quantity = F.size("product_ids") - F.size(F.array_remove("product_ids", F.col("product_id")))
    return once.select(*keys, "product_id", quantity.cast("long").alias("quantity"))


def basket_quantities(baskets: DataFrame) -> DataFrame:
    """How many baskets hold each product with each quantity (its units in
    the basket)."""
    return product_quantities(baskets).groupBy("product_id", "quantity").agg(F.count("*").alias("baskets"))


def basket_size_distribution(sizes: DataFrame) -> DataFrame:
    """Histogram of basket sizes (units, 0 for empty) per store."""
    return (sizes.groupBy("store_id", F.col("units").alias("unidades"))
            .agg(F.count("*").alias("transacciones")))


def store_profile(sizes: DataFrame) -> DataFrame:
    """Baskets and distinct customers per store."""
    return sizes.groupBy("store_id").agg(
        F.count("*").alias("transacciones"),
        F.count_distinct("customer_id").alias("clientes_unicos"))


def dataset_profile(sizes: DataFrame) -> DataFrame:
    """One row: baskets, stores, first and last purchase date."""
    return sizes.agg(
        F.count("*").alias("transacciones"),
        F.count_distinct("store_id").alias("tiendas"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def store_weekday_profile(sizes: DataFrame) -> DataFrame:
    """Baskets and units per store and weekday (Monday = 0)."""
    return (sizes.groupBy("store_id", calendar.day_order(F.col("date")).alias("day_order"))
            .agg(F.count("*").alias("transacciones"), F.sum("units").alias("unidades"))
            .select("store_id", "day_order",
                    F.element_at(F.array(*[F.lit(n) for n in calendar.WEEKDAY_NAMES]),
                                 F.col("day_order") + 1).alias("dia"),
                    "transacciones", "unidades"))


def customer_day_visits(sizes: DataFrame) -> DataFrame:
    """A customer's same-day baskets, across stores, as one visit."""
    return (sizes.groupBy("customer_id", F.col("date").alias("fecha"))
            .agg(F.count("*").alias("transacciones"), F.sum("units").alias("unidades")))


def cross_store_customers(sizes: DataFrame) -> DataFrame:
    """Customers whose baskets span two or more stores."""
    return (sizes.select("customer_id", "store_id").distinct()
            .groupBy("customer_id").agg(F.count("*").alias("tiendas_visitadas"))
            .where(F.col("tiendas_visitadas") > 1))


def store_customer_overlap(sizes: DataFrame) -> DataFrame:
    """Customers shared by each pair of stores.

    Customers are first reduced to their sorted store sets and counted per
    distinct set, so store pairs are generated per distinct set rather
    than per customer; a set is bounded by the number of stores."""
    sets = (sizes.select("customer_id", "store_id").distinct()
            .groupBy("customer_id").agg(F.array_sort(F.collect_list("store_id")).alias("stores"))
            .where(F.size("stores") > 1)
            .groupBy("stores").agg(F.count("*").alias("customers")))
    pairs = sets.select(
        "customers",
        F.explode(F.flatten(F.transform(
            "stores",
            lambda a, i: F.transform(F.slice("stores", i + 2, F.size("stores")),
                                     lambda b: F.struct(a.alias("store_a"), b.alias("store_b"))))))
        .alias("pair"))
    return (pairs.groupBy(F.col("pair.store_a").alias("store_a"), F.col("pair.store_b").alias("store_b"))
            .agg(F.sum("customers").alias("clientes")))
