"""Data-quality reports over the raw store lines and the catalogue.

They count raw rows, before any cleaning, so they explain exactly what
the loaders drop or keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canasta.functions.calendar import utc_date
from canasta.functions.cleaning import all_tokens, parse_iso_date

RAW_COLUMNS = ["source_file", "delivered_at", "date", "store_id", "customer_id", "products"]

# The checks of the quality report, in report order.
QUALITY_CHECKS = ["lines", "bad_date", "null_store", "null_customer", "store_file_mismatch",
                  "empty_basket", "bad_token_lines", "repeated_lines", "uncatalogued_units",
                  "duplicate_links", "unknown_category_links"]


def _file_store(source_file: F.Column) -> F.Column:
    """Leading digits of the file name (the last path element)."""
    name = F.regexp_extract(source_file, r"([^/\\]*)$", 1)
    return F.regexp_extract(name, r"^(\d+)", 1).try_cast("int")


def data_quality_report(lines: DataFrame, links: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per check with the number of raw rows showing the defect.

    Every line check depends only on the line's content, so all of them
    are computed on distinct lines with their number of copies: one scan,
    one shuffle (identical lines collapse map-side before it), and the
    token check explodes the distinct lines weighted by their copies."""
    raw = lines.select(*RAW_COLUMNS)
    distinct = raw.groupBy(*RAW_COLUMNS).agg(F.count("*").alias("copies"))
    tokens = all_tokens(F.col("products"))

    def weighted(cond: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, F.col("copies"))), F.lit(0))

    line_stats = distinct.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("lines"),
        weighted(parse_iso_date(F.col("date")).isNull()).alias("bad_date"),
        weighted(F.col("store_id").isNull()).alias("null_store"),
        weighted(F.col("customer_id").isNull()).alias("null_customer"),
        weighted(F.col("store_id").isNotNull()
                 & ~F.col("store_id").eqNullSafe(_file_store(F.col("source_file"))))
        .alias("store_file_mismatch"),
        weighted(F.size(tokens) == 0).alias("empty_basket"),
        weighted(F.exists(tokens, lambda t: ~t.rlike(r"^\d+$"))).alias("bad_token_lines"),
        (F.coalesce(F.sum("copies"), F.lit(0)) - F.count("*")).alias("repeated_lines"),
    )

    digit_units = (distinct.select("copies", F.explode(tokens).alias("t"))
                   .where(F.col("t").rlike(r"^\d+$"))
                   .select("copies", F.col("t").try_cast("bigint").alias("product_id"))
                   .groupBy("product_id").agg(F.sum("copies").alias("n")))
    present = links.select("product_id").distinct()
    uncatalogued = (digit_units.join(present, "product_id", "left_anti")
                    .agg(F.coalesce(F.sum("n"), F.lit(0))).scalar())

    ids = categories.select("category_id").distinct().withColumn("known", F.lit(True))
    link_groups = (links.groupBy("product_id", "category_id").agg(F.count("*").alias("copies"))
                   .join(ids, "category_id", "left"))
    link_stats = link_groups.agg(
        (F.coalesce(F.sum("copies"), F.lit(0)) - F.count("*")).alias("duplicate_links"),
        F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("copies"))), F.lit(0))
        .alias("unknown_category_links"))

    values = line_stats.select(
        "*", uncatalogued.cast("long").alias("uncatalogued_units"),
        link_stats.select("duplicate_links").scalar().alias("duplicate_links"),
        link_stats.select("unknown_category_links").scalar().alias("unknown_category_links"))
    pairs = F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("rows"))
                      for c in QUALITY_CHECKS])
    return values.select(F.inline(pairs))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Store-file lines occurring more than once (all columns equal, nulls
    equal), with their number of copies. Map-side partial aggregation
    collapses copies before the shuffle, however many there are."""
    return (lines.select(*RAW_COLUMNS).groupBy(*RAW_COLUMNS)
            .agg(F.count("*").alias("copies"))
            .where(F.col("copies") > 1))


def delivery_profile(lines: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per delivered file: lines, rejected lines, the accepted purchase-date
    range and accepted lines dated more than ``late_after_days`` before the
    delivery's UTC calendar date."""
    d = parse_iso_date(F.col("date"))
    accepted = d.isNotNull() & F.col("store_id").isNotNull() & F.col("customer_id").isNotNull()
    late = accepted & (d < F.date_sub(utc_date(F.col("delivered_at")), late_after_days))
    return (lines.groupBy("source_file")
            .agg(F.max("delivered_at").alias("delivered_at"),
                 F.count("*").alias("lines"),
                 F.count_if(~accepted).alias("rejected"),
                 F.min(F.when(accepted, d)).alias("first_date"),
                 F.max(F.when(accepted, d)).alias("last_date"),
                 F.count_if(late).alias("late_lines")))


def late_line_impact(lines: DataFrame) -> DataFrame:
    """Per delivered file: its baskets, those of store dates for which an
    earlier delivery already had baskets, and the number of such dates.

    Lines are first counted per file, store and date. A file without baskets
    keeps one row with a null date, which stays apart from all others."""
    d = parse_iso_date(F.col("date"))
    accepted = d.isNotNull() & F.col("store_id").isNotNull() & F.col("customer_id").isNotNull()
    days = (lines.groupBy("source_file", F.when(accepted, F.col("store_id")).alias("store"),
                          F.when(accepted, d).alias("day"))
            .agg(F.count_if(accepted).alias("n"), F.min("delivered_at").alias("seen")))
    dated = days.withColumn("delivered_at", F.min("seen").over(Window.partitionBy("source_file")))
    apart = F.when(F.col("day").isNull(), F.col("source_file"))
    first = F.min("delivered_at").over(Window.partitionBy("store", "day", apart))
    late = F.col("day").isNotNull() & (F.col("first") < F.col("delivered_at"))
    return (dated.withColumn("first", first).groupBy("source_file")
            .agg(F.min("delivered_at").alias("delivered_at"), F.sum("n").alias("baskets"),
                 F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).alias("late_baskets"),
                 F.count_if(late).alias("changed_dates")))
