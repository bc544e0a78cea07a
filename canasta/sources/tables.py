"""A folder of input tables, one Parquet file (or folder) per table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canasta.sources import catalog, store_files
from canasta.sources.schemas import BASKET_SCHEMA


class BasketTables:
    """Lazy access to the store-line table and the catalogue under ``root``.

    Every accessor returns a fresh lazy DataFrame; filters and column
    pruning reach the Parquet scan because nothing is materialised here.
    """

    LINES = "basket_lines"
    CATEGORIES = "category_catalog"
    LINKS = "product_category_links"
    ARCHIVES = "landing_archives"
    BLOBS = "cloud_blobs"
    LANDINGS = "file_landings"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def lines(self, stores: Iterable[int] | None = None) -> DataFrame:
        return store_files.read_basket_lines(self.spark, self.path(self.LINES), stores)

    def baskets(self, stores: Iterable[int] | None = None) -> DataFrame:
        return store_files.baskets_from_lines(self.lines(stores))

    def sizes(self, stores: Iterable[int] | None = None) -> DataFrame:
        return store_files.basket_sizes(self.lines(stores))

    def units(self, stores: Iterable[int] | None = None) -> DataFrame:
        return store_files.units_from_baskets(self.baskets(stores))

    def categories(self) -> DataFrame:
        return catalog.read_categories(self.spark, self.path(self.CATEGORIES))

    def links(self) -> DataFrame:
        return catalog.read_links(self.spark, self.path(self.LINKS))

    def product_names(self) -> DataFrame:
        return catalog.product_names(self.links(), self.categories())

    def archives(self) -> DataFrame:
        return self.spark.read.parquet(self.path(self.ARCHIVES))

    def blobs(self) -> DataFrame:
        return self.spark.read.parquet(self.path(self.BLOBS))

    def landings(self) -> DataFrame:
        return self.spark.read.parquet(self.path(self.LANDINGS))


class LoadedTables(BasketTables):
    """The same accessors over tables already written by the load jobs:
    ``baskets/`` (partitioned by store, from ``load_store_files``) under
    ``warehouse``, and the raw catalogue under ``root``. Reports then skip
    parsing the store lines, and a store list prunes whole partitions."""

    def __init__(self, spark: SparkSession, root: str, warehouse: str):
        super().__init__(spark, root)
        self.warehouse = warehouse.rstrip("/")

    def baskets(self, stores: Iterable[int] | None = None) -> DataFrame:
        df = self.spark.read.schema(BASKET_SCHEMA).parquet(f"{self.warehouse}/baskets")
        return store_files.filter_stores(df, stores).select(*BASKET_SCHEMA.fieldNames())

    def sizes(self, stores: Iterable[int] | None = None) -> DataFrame:
        b = self.baskets(stores)
        return b.select("transaction_id", "date", "store_id", "customer_id",
                        F.size("product_ids").cast("long").alias("units"))

    def units(self, stores: Iterable[int] | None = None) -> DataFrame:
        return store_files.units_from_baskets(self.baskets(stores))
