"""Small input tables built by the tests themselves.

The nine-basket set below is made up for the tests. It has an unmapped
product, extra spaces, same-day repeats, a customer in two stores, an
empty basket, a bad token, identical lines, date gaps, a product in two
categories, a duplicate link and a link to an unknown category.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from canasta.sources.schemas import BASKET_LINES_SCHEMA, CATEGORY_SCHEMA, LINK_SCHEMA

DELIVERED = dt.datetime(2013, 2, 4, 3, 0, 0)

# (store file, date, store, customer, products)
NINE_BASKETS = [
    ("102_Tran.csv", "2013-01-01", 102, 1, "20 3 1"),
    ("102_Tran.csv", "2013-01-01", 102, 1, " 3  1\r"),
    ("102_Tran.csv", "2013-01-02", 102, 2, "3 3 99"),
    ("102_Tran.csv", "2013-01-06", 102, 3, ""),
    ("102_Tran.csv", "2013-01-07", 102, 2, "1 x 20"),
    ("103_Tran.csv", "2013-01-01", 103, 1, "3"),
    ("103_Tran.csv", "2013-01-07", 103, 4, "1 3"),
    ("103_Tran.csv", "2013-01-07", 103, 4, "1 3"),
    ("103_Tran.csv", "2013-02-01", 103, 2, "7 3 3 3 3 3"),
]

CATEGORIES = [(1, "QUESO"), (2, "VERDURAS RAIZ,TUBERCULO Y BULBOS"), (3, "JUGOS "), (4, "HUEVOS")]
LINKS = [(1, 1), (3, 2), (3, 3), (20, 1), (20, 1), (7, 9)]


def write_tables(spark: SparkSession, root: str, lines, categories=CATEGORIES, links=LINKS) -> str:
    """Write store lines (file, date, store, customer, products) and a
    catalogue as the Parquet tables the library reads."""
    rows = [(f"landing/2013-02-04/t/{f}", DELIVERED, d, s, c, p) for f, d, s, c, p in lines]
    spark.createDataFrame(rows, BASKET_LINES_SCHEMA).coalesce(1).write.parquet(
        os.path.join(root, "basket_lines.parquet"))
    spark.createDataFrame(categories, CATEGORY_SCHEMA).coalesce(1).write.parquet(
        os.path.join(root, "category_catalog.parquet"))
    spark.createDataFrame(links, LINK_SCHEMA).coalesce(1).write.parquet(
        os.path.join(root, "product_category_links.parquet"))
    return root
