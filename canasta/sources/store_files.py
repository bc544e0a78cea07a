"""Store transaction lines: reading, validation, ids and baskets.

A line is one purchase (basket). Its products are a space-separated list
of product ids, one token per unit. Lines are typed with built-in
expressions only; the basket id comes from the line's position in the
file it was read from, so it needs no shuffle and is the same on every
rerun over the same files, whatever the read partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canasta.functions.cleaning import integer_field, parse_iso_date, product_ids
from canasta.session import materialize
from canasta.sources.schemas import BASKET_LINES_SCHEMA

LINE_FILE = "_line_file"
LINE_INDEX = "_line_index"


def line_id(file_col: Column, index_col: Column) -> Column:
    """Basket id from a file path and a position in it: 16 hex digits of
    the path hash, a dash, then the position."""
    return F.concat(F.lpad(F.hex(F.xxhash64(file_col)), 16, "0"), F.lit("-"),
                    index_col.cast("string"))


def read_basket_lines(spark: SparkSession, path: str,
                      stores: Iterable[int] | None = None) -> DataFrame:
    """Read the store-line table (Parquet) and keep each row's file and
    row position for its basket id. A store list becomes a filter that
    Spark pushes into the Parquet scan."""
    df = spark.read.schema(BASKET_LINES_SCHEMA).parquet(path)
    df = df.select("*", F.col("_metadata.file_path").alias(LINE_FILE),
                   F.col("_metadata.row_index").alias(LINE_INDEX))
    return filter_stores(df, stores)


def read_store_csv(spark: SparkSession, path: str, relative_to: str | None = None) -> DataFrame:
    """Read raw `<store>_Tran.csv` files: pipe-separated, no header, CRLF or LF.

    Every line keeps its number in the file, which gives identical lines
    distinct, rerun-stable ids. A file of any size is read by many tasks:
    see number_lines(). ``source_file`` is the path relative to
    ``relative_to`` when given.
    """
    lines = (spark.read
             .text(path, lineSep="\n", pathGlobFilter="*_Tran.csv", recursiveFileLookup=True)
             .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_modification_time").alias("delivered_at"),
                     F.col("_metadata.file_block_start").alias("_block")))
    return _fields_of_lines(number_lines(lines), relative_to)


def number_lines(lines: DataFrame) -> DataFrame:
    """Replace ``_block``, where the byte range that a line was read from
    begins in its file_path, by ``pos``, the line's number in the file from 0.

    Lines are written once, numbered in the order they were read in. The
    lines of each byte range are then counted and the counts added up along
    the file, so only one row for each range is sorted and the numbers do not
    depend on where the ranges begin."""
    read = materialize(lines.withColumn("_order", F.monotonically_increasing_id()), "store-lines")
    ranges = read.groupBy("file_path", "_block").agg(F.count("*").alias("_lines"), F.min("_order").alias("_first"))
    before = F.sum("_lines").over(Window.partitionBy("file_path").orderBy("_block")) - F.col("_lines")
    starts = ranges.select("file_path", "_block", (before - F.col("_first")).alias("_shift"))
    return read.join(starts, ["file_path", "_block"]).withColumn("pos", F.col("_order") + F.col("_shift")).drop(
        "_block", "_order", "_shift")


def lines_from_text(files: DataFrame, relative_to: str | None = None) -> DataFrame:
    """Split whole-file text rows (value, file_path, delivered_at) into
    raw store lines with their line position."""
    return _fields_of_lines(files.select(
        "file_path", "delivered_at", F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line")), relative_to)


def _fields_of_lines(lines: DataFrame, relative_to: str | None) -> DataFrame:
    lines = lines.select(
        "file_path", "delivered_at", "pos",
        F.regexp_replace("line", "\r$", "").alias("line"))
    lines = lines.where(F.length("line") > 0)
    fields = F.split(F.col("line"), r"\|", -1)
    return lines.select(
        source_file_expr(F.col("file_path"), relative_to).alias("source_file"),
        F.col("delivered_at"),
        F.nullif(F.get(fields, 0), F.lit("")).alias("date"),
        integer_field(F.get(fields, 1), "int").alias("store_id"),
        integer_field(F.get(fields, 2), "bigint").alias("customer_id"),
        F.nullif(F.get(fields, 3), F.lit("")).alias("products"),
        F.col("file_path").alias(LINE_FILE),
        F.col("pos").cast("long").alias(LINE_INDEX),
    )


def source_file_expr(path: Column, relative_to: str | None) -> Column:
    """The file path relative to the parent of ``relative_to``, so a file
    under ``.../landing/2013-01-08/b1/`` becomes ``landing/2013-01-08/b1/...``
    whatever scheme (``file:``, ``hdfs:``) Spark reports it with."""
    if not relative_to:
        return path
    root = relative_to.rstrip("/")
    parent = root.rsplit("/", 1)[0] + "/" if "/" in root else ""
    # Paths come back with a scheme (file:/...); match on the part after it.
    tail = parent.split(":", 1)[-1] if parent.startswith(("file:", "hdfs:", "s3")) else parent
    return F.when(F.instr(path, tail) > 0,
                  F.substring(path, F.instr(path, tail) + len(tail), 1 << 30)).otherwise(path)


def union_lines(*frames: DataFrame) -> DataFrame:
    """Combine per-store (or per-delivery) line tables, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def filter_stores(df: DataFrame, stores: Iterable[int] | None) -> DataFrame:
    """Keep the listed stores; None or an empty list keeps all."""
    if stores is None:
        return df
    stores = [int(s) for s in stores]
    if not stores:
        return df
    return df.where(F.col("store_id").isin(stores))


def typed_lines(lines: DataFrame) -> DataFrame:
    """Add the typed date, product ids, validity and reject reason to raw lines."""
    d = parse_iso_date(F.col("date"))
    reason = (F.when(d.isNull(), F.lit("bad_date"))
              .when(F.col("store_id").isNull(), F.lit("null_store"))
              .when(F.col("customer_id").isNull(), F.lit("null_customer")))
    return lines.select(
        "*",
        line_id(F.col(LINE_FILE), F.col(LINE_INDEX)).alias("transaction_id"),
        d.alias("_date"),
        reason.alias("reject_reason"),
    )


def baskets_from_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid lines as baskets: (transaction_id, date, store_id, customer_id,
    product_ids, source_file). Identical lines stay separate baskets."""
    t = typed_lines(lines).where(F.col("reject_reason").isNull())
    return t.select(
        "transaction_id", F.col("_date").alias("date"), "store_id", "customer_id",
        product_ids(F.col("products")).alias("product_ids"), "source_file", *keep)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines failing the date, store or customer rule, raw fields kept."""
    t = typed_lines(lines).where(F.col("reject_reason").isNotNull())
    return t.select("transaction_id", "source_file", "delivered_at", "date", "store_id",
                    "customer_id", "products", "reject_reason")


def basket_sizes(lines: DataFrame) -> DataFrame:
    """Baskets with their unit count and no product list: for reports that
    only need counts, so no explode and no array is materialised."""
    t = typed_lines(lines).where(F.col("reject_reason").isNull())
    return t.select(
        "transaction_id", F.col("_date").alias("date"), "store_id", "customer_id",
        F.size(product_ids(F.col("products"))).cast("long").alias("units"))


def units_from_baskets(baskets: DataFrame) -> DataFrame:
    """One row per unit: the basket's columns and one product_id."""
    cols = [c for c in baskets.columns if c != "product_ids"]
    # explode_outer plus a null filter, rather than explode: explode makes
    # the optimizer infer size(product_ids) > 0 and evaluate the product
    # parsing a second time, in the scan, for that filter.
    return (baskets.select(*cols, F.explode_outer("product_ids").alias("product_id"))
            .where(F.col("product_id").isNotNull()))
