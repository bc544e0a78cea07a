"""Reports over a folder of input tables (`basket_lines`, `category_catalog`,
`product_category_links`, ...), one Parquet table each.

Every function reads the whole tables under ``root`` lazily; optional
store lists become filters that reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from canasta.operators import approximate as approx
from canasta.operators import categories as cat
from canasta.operators import customers as cust
from canasta.operators import distribution as dist
from canasta.operators import evaluation, forecast, mining, models
from canasta.operators import quality as qual
from canasta.operators import snapshot
from canasta.operators import summary as summ
from canasta.operators import timeseries as ts
from canasta.session import materialize
from canasta.sources import archives, blobs, store_files
from canasta.sources.tables import BasketTables

Stores = Iterable[int] | None


def _t(spark: SparkSession, root: str) -> BasketTables:
    return BasketTables(spark, root)


# Headline figures and rankings

def kpis(spark: SparkSession, root: str, stores: Stores = None,
         count_after_join: bool = False) -> DataFrame:
    """Headline KPIs (units, baskets, distinct customers, products and stores,
    units per basket), optionally for some stores."""
    t = _t(spark, root)
    if count_after_join:
        return summ.kpis_after_join(t.baskets(stores), t.units(stores), t.links())
    return summ.kpis(t.baskets(stores))


def kpis_by_store(spark: SparkSession, root: str) -> DataFrame:
    """The headline KPIs computed separately for each store."""
    return summ.kpis_by_store(_t(spark, root).baskets())


def kpis_by_store_month(spark: SparkSession, root: str) -> DataFrame:
    """Baskets, units, customers and units per basket per store and calendar month."""
    return summ.kpis_by_store_month(_t(spark, root).sizes())


def top_products(spark: SparkSession, root: str, stores: Stores = None, n: int = 10,
                 count_after_join: bool = False) -> DataFrame:
    """The n products with most units, with their category label."""
    t = _t(spark, root)
    links = t.links() if count_after_join else None
    return summ.top_products(t.units(stores), t.product_names(), n, links)


def top_customers(spark: SparkSession, root: str, stores: Stores = None, n: int = 10) -> DataFrame:
    """The n customers with most baskets, with their units and distinct products."""
    t = _t(spark, root)
    return summ.top_customers(t.sizes(stores), t.units(stores), n)


def top_products_by_store(spark: SparkSession, root: str) -> DataFrame:
    """The ten products with most units in each store."""
    return summ.top_products_by_store(_t(spark, root).units())


def list_stores(spark: SparkSession, root: str) -> DataFrame:
    """The stores that have baskets."""
    return summ.list_stores(_t(spark, root).sizes())


def daily_transactions(spark: SparkSession, root: str, stores: Stores = None) -> DataFrame:
    """Baskets per purchase date."""
    return summ.daily_transactions(_t(spark, root).sizes(stores))


def basket_quantities(spark: SparkSession, root: str) -> DataFrame:
    """How many baskets hold each product in each quantity."""
    return summ.basket_quantities(_t(spark, root).baskets())


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of basket sizes in units, per store."""
    return summ.basket_size_distribution(_t(spark, root).sizes())


def store_profile(spark: SparkSession, root: str) -> DataFrame:
    """Baskets and distinct customers per store."""
    return summ.store_profile(_t(spark, root).sizes())


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """Basket count, store count and date range of the whole data set."""
    return summ.dataset_profile(_t(spark, root).sizes())


def store_weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    """Baskets and units per store and weekday."""
    return summ.store_weekday_profile(_t(spark, root).sizes())


def customer_day_visits(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's same-day baskets, across stores, as one visit."""
    return summ.customer_day_visits(_t(spark, root).sizes())


def cross_store_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers who bought in two or more stores."""
    return summ.cross_store_customers(_t(spark, root).sizes())


def store_customer_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Customers shared by each pair of stores."""
    return summ.store_customer_overlap(_t(spark, root).sizes())


# Categories

def category_totals(spark: SparkSession, root: str, stores: Stores = None) -> DataFrame:
    """Units and distinct baskets per category name, uncategorised included."""
    t = _t(spark, root)
    return cat.category_totals(t.units(stores), t.product_names())


def category_coverage(spark: SparkSession, root: str, stores: Stores = None) -> DataFrame:
    """Units whose product reaches no category, and their share of all units."""
    t = _t(spark, root)
    return cat.category_coverage(t.units(stores), t.product_names())


def top_categories(spark: SparkSession, root: str, stores: Stores = None) -> DataFrame:
    """The ten named categories with most units."""
    t = _t(spark, root)
    return cat.top_categories(t.units(stores), t.product_names())


def top_categories_by_baskets(spark: SparkSession, root: str, stores: Stores = None) -> DataFrame:
    """The ten named categories in most baskets."""
    t = _t(spark, root)
    return cat.top_categories(t.units(stores), t.product_names(), metric="transacciones")


def category_share(spark: SparkSession, root: str, stores: Stores = None) -> DataFrame:
    """Pie slices of the top eight named categories plus the rest as 'OTRAS'."""
    t = _t(spark, root)
    return cat.category_share(t.units(stores), t.product_names())


def top_products_by_category(spark: SparkSession, root: str) -> DataFrame:
    """The five products with most units in each named category."""
    t = _t(spark, root)
    return cat.top_products_by_category(t.units(), t.product_names())


def category_mix_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Units and baskets per store and category."""
    t = _t(spark, root)
    return cat.category_mix_by_store(t.units(), t.product_names())


def category_units_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Units per calendar month and category."""
    t = _t(spark, root)
    return cat.category_units_by_month(t.units(), t.product_names())


def unmapped_products(spark: SparkSession, root: str) -> DataFrame:
    """Sold products absent from the product-category bridge, with their units."""
    t = _t(spark, root)
    return cat.unmapped_products(t.units(), t.links())


def product_category_label(spark: SparkSession, root: str) -> DataFrame:
    """One category label per sold product."""
    t = _t(spark, root)
    return cat.product_category_label(t.units(), t.product_names())


def catalog_profile(spark: SparkSession, root: str) -> DataFrame:
    """Size and gaps of the product-category catalogue."""
    t = _t(spark, root)
    return cat.catalog_profile(t.links(), t.categories())


def catalog_category_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Linked products per catalogue category, empty ones included."""
    t = _t(spark, root)
    return cat.catalog_category_sizes(t.links(), t.categories())


# Time series

def time_series(spark: SparkSession, root: str, grain: str = "dia",
                metric: str = "transacciones", stores: Stores = None) -> DataFrame:
    """Baskets or units per day, ISO week or month."""
    return ts.time_series(_t(spark, root).sizes(stores), grain, metric)


def time_series_daily_transactions(spark: SparkSession, root: str, stores: Stores = None) -> DataFrame:
    """Baskets per day."""
    return time_series(spark, root, "dia", "transacciones", stores)


def time_series_daily_units(spark: SparkSession, root: str, stores: Stores = None) -> DataFrame:
    """Units per day."""
    return time_series(spark, root, "dia", "unidades", stores)


def time_series_weekly_transactions(spark: SparkSession, root: str, stores: Stores = None) -> DataFrame:
    """Baskets per ISO week (labelled by its Monday)."""
    return time_series(spark, root, "semana", "transacciones", stores)


def time_series_weekly_units(spark: SparkSession, root: str, stores: Stores = None) -> DataFrame:
    """Units per ISO week (labelled by its Monday)."""
    return time_series(spark, root, "semana", "unidades", stores)


def time_series_monthly_transactions(spark: SparkSession, root: str, stores: Stores = None) -> DataFrame:
    """Baskets per calendar month."""
    return time_series(spark, root, "mes", "transacciones", stores)


def time_series_monthly_units(spark: SparkSession, root: str, stores: Stores = None) -> DataFrame:
    """Units per calendar month."""
    return time_series(spark, root, "mes", "unidades", stores)


def time_series_by_store(spark: SparkSession, root: str, stores: Stores = None) -> DataFrame:
    """Weekly baskets and units per store."""
    return ts.time_series_by_store(_t(spark, root).sizes(stores))


def moving_average_7d(spark: SparkSession, root: str, stores: Stores = None,
                      metric: str = "transacciones") -> DataFrame:
    """Daily series with its trailing seven-calendar-day average."""
    return ts.moving_average_7d(_t(spark, root).sizes(stores), metric)


def weekday_week_counts(spark: SparkSession, root: str, stores: Stores = None) -> DataFrame:
    """Baskets by ISO year, ISO week and weekday, for a heat map."""
    return ts.weekday_week_counts(_t(spark, root).sizes(stores))


def weekday_week_pivot(spark: SparkSession, root: str, stores: Stores = None,
                       iso_year: int = 2013) -> DataFrame:
    """Weekday rows by ISO-week columns of basket counts for one ISO year."""
    return ts.weekday_week_pivot(_t(spark, root).sizes(stores), iso_year)


# Distributions and customers

def box_units_by_category(spark: SparkSession, root: str, limit: int = 12,
                          stores: Stores = None) -> DataFrame:
    """Box-plot statistics of units per basket for the top named categories."""
    t = _t(spark, root)
    return dist.box_units_by_category(t.units(stores), t.product_names(), limit)


def box_transactions_by_store(spark: SparkSession, root: str, stores: Stores = None) -> DataFrame:
    """Box-plot statistics of baskets per customer, per store."""
    return dist.box_transactions_by_store(_t(spark, root).sizes(stores))


def customer_features(spark: SparkSession, root: str, stores: Stores = None) -> DataFrame:
    """Six behaviour features per customer."""
    t = _t(spark, root)
    return cust.customer_features(t.sizes(stores), t.units(stores), t.product_names())


def feature_correlation(spark: SparkSession, root: str, stores: Stores = None) -> DataFrame:
    """Pearson correlation matrix of the customer features."""
    return cust.feature_correlation(customer_features(spark, root, stores))


def ols_trend(spark: SparkSession, root: str, stores: Stores = None) -> DataFrame:
    """Least-squares trend line for every ordered pair of customer features."""
    return cust.ols_trend(customer_features(spark, root, stores))


def correlation_extremes(spark: SparkSession, root: str, stores: Stores = None) -> DataFrame:
    """The three most positive and three most negative feature correlations."""
    return cust.correlation_extremes(feature_correlation(spark, root, stores))


def sample_customers(spark: SparkSession, root: str, n: int = 5000, seed: int = 42,
                     stores: Stores = None) -> DataFrame:
    """A deterministic sample of customer features, with the population size."""
    return cust.sample_customers(customer_features(spark, root, stores), n, seed)


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly retention of customers by the month of their first purchase."""
    return cust.customer_retention(_t(spark, root).sizes())


# Data quality

def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each known defect of the raw lines and the catalogue."""
    t = _t(spark, root)
    return qual.data_quality_report(t.lines(), t.links(), t.categories())


def duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Store-file lines that occur more than once, with their copies."""
    return qual.duplicate_lines(_t(spark, root).lines())


def delivery_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: lines, rejects, date range and late lines."""
    return qual.delivery_profile(_t(spark, root).lines())


def late_line_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: baskets that it adds to dates already reported."""
    return qual.late_line_impact(_t(spark, root).lines())


# Approximate reports

def approx_distinct_customers_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers per date and store (HLL sketch)."""
    return approx.approx_distinct_customers_by_day(_t(spark, root).sizes())


def approx_basket_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate basket-size percentiles per store."""
    return approx.approx_basket_size_quantiles(_t(spark, root).sizes())


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """The twenty heaviest products by units."""
    return approx.approx_top_products(_t(spark, root).units())


# Bought-together analysis

def product_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Product pairs bought together in at least two baskets."""
    return mining.product_pair_counts(_t(spark, root).baskets())


def association_rules(spark: SparkSession, root: str, min_support: float = 0.01,
                      min_confidence: float = 0.2) -> DataFrame:
    """Bought-together rules between products."""
    return mining.association_rules(_t(spark, root).baskets(), min_support, min_confidence)


def category_association_rules(spark: SparkSession, root: str, min_support: float = 0.05,
                               min_confidence: float = 0.3) -> DataFrame:
    """Bought-together rules between named categories."""
    t = _t(spark, root)
    return mining.category_association_rules(t.units(), t.product_names(), min_support, min_confidence)


def recommend_from_rules(spark: SparkSession, root: str, min_support: float = 0.01,
                         min_confidence: float = 0.2, n: int = 5) -> DataFrame:
    """Unbought products per customer from the rules their purchases fire."""
    # Written once, as the product lists take long to parse.
    baskets = materialize(_t(spark, root).baskets().select("transaction_id", "customer_id", "product_ids"), "baskets")
    rules = mining.mine_rules(mining.basket_item_sets(baskets), min_support, min_confidence)
    return mining.recommend_from_rules(store_files.units_from_baskets(baskets), rules, n)


def category_affinity_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Lift of each pair of categories within each store."""
    t = _t(spark, root)
    return mining.category_affinity_by_store(t.units(), t.product_names())


# Storage-container blobs

def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every stored result document, decoded."""
    return blobs.read_snapshots(_t(spark, root).blobs())


def latest_snapshot(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The most recent result document, or a given one, decoded."""
    return blobs.latest_snapshot(_t(spark, root).blobs(), path)


def snapshot_tables(spark: SparkSession, root: str) -> DataFrame:
    """The latest result document flattened into one long table."""
    return blobs.snapshot_tables(blobs.latest_snapshot(_t(spark, root).blobs()))


def reconcile_results(spark: SparkSession, root: str) -> DataFrame:
    """Every figure of the latest result document beside its value over the
    baskets now loaded."""
    t = _t(spark, root)
    return snapshot.reconcile_results(snapshot_tables(spark, root), t.sizes(), t.units(), t.product_names())


def read_items_json(spark: SparkSession, root: str) -> DataFrame:
    """Exploded unit rows from the blobs, typed."""
    return blobs.read_items_json(_t(spark, root).blobs())


# ZIP deliveries

def unpack_zip_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Store-file lines from the delivered ZIP archives."""
    return archives.unpack_zip_deliveries(_t(spark, root).archives())


def zip_delivery_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered archive: whether it opens, its store files and lines."""
    return archives.zip_delivery_profile(_t(spark, root).archives())


# Models

def segment_customers(spark: SparkSession, root: str, k: int = 4, seed: int = 42) -> DataFrame:
    """Four customer segments by k-means on standardised features."""
    return models.segment_customers(customer_features(spark, root), k, seed)


def recommend_collaborative(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Ten unbought products per customer by implicit ALS."""
    return models.recommend_collaborative(_t(spark, root).units(), n)


def basket_size_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Basket-size quartiles and average behaviour of each customer segment."""
    return models.basket_size_by_segment(_t(spark, root).sizes(), customer_features(spark, root))


def evaluate_recommenders(spark: SparkSession, root: str, cutoff: dt.date = dt.date(2013, 6, 1)) -> DataFrame:
    """Popularity, rules and collaborative filtering from baskets before
    ``cutoff``, judged on purchases from then on."""
    return evaluation.evaluate_recommenders(_t(spark, root).baskets(), cutoff)


# Added reports

def kpis_after_join(spark: SparkSession, root: str) -> DataFrame:
    """The headline KPIs with units counted over the raw unit-to-bridge join
    rows: shows how far totals taken after the category join overstate
    units (products with several or duplicated bridge rows)."""
    return kpis(spark, root, count_after_join=True)


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw store lines the basket loader rejects, with the first failing
    rule (bad_date, null_store, null_customer)."""
    rejects = store_files.rejected_lines(_t(spark, root).lines())
    return rejects.drop("transaction_id")


def suggest_categories(spark: SparkSession, root: str) -> DataFrame:
    """A category for each sold product that has none."""
    t = BasketTables(spark, root)
    return cat.suggest_categories(t.baskets(), t.product_names())


def forecast_product_demand(spark: SparkSession, root: str) -> DataFrame:
    """Units that each store will sell of each product in the next four weeks."""
    t = BasketTables(spark, root)
    return forecast.forecast_product_demand(t.sizes(), t.units())
