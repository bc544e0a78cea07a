"""Category list and product-category bridge.

The bridge is many-to-many and dirty: duplicate rows, null category ids
and links to categories missing from the list. Reports use the cleaned
forms below; the catalogue grows with the product range, not with the
number of baskets, so joins against it stay small next to the facts and
Spark's size-checked broadcast (static or adaptive) applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canasta.functions.cleaning import UNCATEGORIZED, trim_space
from canasta.sources.schemas import CATEGORY_SCHEMA, LINK_SCHEMA


def read_categories(spark: SparkSession, path: str) -> DataFrame:
    """The category table (Parquet) with its declared schema."""
    return spark.read.schema(CATEGORY_SCHEMA).parquet(path)


def read_links(spark: SparkSession, path: str) -> DataFrame:
    """The product-category bridge (Parquet) with its declared schema."""
    return spark.read.schema(LINK_SCHEMA).parquet(path)


def read_categories_csv(spark: SparkSession, path: str) -> DataFrame:
    """`Categories.csv`: pipe-separated, no header."""
    return spark.read.schema(CATEGORY_SCHEMA).options(sep="|", header=False).csv(path)


def read_links_csv(spark: SparkSession, path: str) -> DataFrame:
    """`ProductCategory.csv`: pipe-separated with a header; the declared
    schema names the columns by position."""
    return spark.read.schema(LINK_SCHEMA).options(sep="|", header=True).csv(path)


def category_names(categories: DataFrame) -> DataFrame:
    """(category_id, category_name) with the name trimmed."""
    return categories.select("category_id", trim_space(F.col("category_name")).alias("category_name"))


def clean_links(links: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct (product_id, category_id, category_name) links whose
    category exists; null and unknown category ids are dropped."""
    known = links.where(F.col("category_id").isNotNull() & F.col("product_id").isNotNull())
    return (known.select("product_id", "category_id").distinct()
            .join(category_names(categories), "category_id", "inner")
            .select("product_id", "category_id", "category_name"))


def product_names(links: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct (product_id, category_name): the named categories a product
    reaches. A unit counts once in each of these."""
    return clean_links(links, categories).select("product_id", "category_name").distinct()


def category_bits(names: DataFrame) -> tuple[DataFrame, list[str]]:
    """One row per product of ``names`` with a bit for each of its categories,
    in as many bigint columns (w0, w1, ...) as their number takes, and the
    category names in the order of the bits: 63 to a column. Categories are
    one short list, however many products there are."""
    listed = sorted(r["category_name"] for r in names.select("category_name").distinct().collect())
    place = F.array_position(F.array(*[F.lit(n) for n in listed]).cast("array<string>"), F.col("category_name")).cast("int") - 1
    words = range(max(1, -(-len(listed) // 63)))
    bits = [F.bit_or(F.when(F.floor(F.col("place") / 63) == w, F.expr("shiftleft(1L, place % 63)")).otherwise(F.lit(0).cast("long")))
            .alias(f"w{w}") for w in words]
    return names.select("product_id", place.alias("place")).groupBy("product_id").agg(*bits), listed


def product_labels(products: DataFrame, names: DataFrame) -> DataFrame:
    """One label per product of ``products`` (a product_id column): its
    category names sorted by code point and joined with ' / ', or the
    uncategorised label. Names are gathered per product, which is bounded
    by the catalogue."""
    wanted = products.select("product_id").distinct()
    per_product = (names.join(wanted, "product_id", "left_semi")
                   .groupBy("product_id")
                   .agg(F.array_join(F.array_sort(F.collect_set("category_name")), " / ")
                        .alias("category_name")))
    return (wanted.join(per_product, "product_id", "left")
            .select("product_id", F.coalesce("category_name", F.lit(UNCATEGORIZED))
                    .alias("category_name")))


def link_problems(links: DataFrame, categories: DataFrame) -> DataFrame:
    """Side report: link rows with a null or unknown category, and
    duplicated link rows, with their number of rows."""
    ids = categories.select("category_id").distinct()
    unknown = (links.join(ids, "category_id", "left_anti")
               .groupBy("product_id", "category_id").count()
               .select(F.lit("unknown_category").alias("problem"), "product_id",
                       "category_id", F.col("count").alias("rows")))
    dupes = (links.groupBy("product_id", "category_id").count()
             .where(F.col("count") > 1)
             .select(F.lit("duplicate_link").alias("problem"), "product_id",
                     "category_id", F.col("count").alias("rows")))
    return unknown.unionByName(dupes)
