"""Time series: daily, ISO-weekly and monthly buckets, per store, moving
averages and the weekday-by-week heat map.

Periods are labelled by their first day; periods without baskets give
no row. Windows run only over the aggregated series (one row per
period), never over baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canasta.functions import calendar

def _metric(metric: str) -> F.Column:
    if metric in ("transacciones", "transactions", "baskets"):
        return F.count("*")
    if metric in ("unidades", "units"):
        return F.sum("units")
    raise ValueError(f"unknown metric {metric!r}")


def time_series(sizes: DataFrame, grain: str = "dia", metric: str = "transacciones") -> DataFrame:
    """(periodo, valor): baskets or units per day, ISO week or month."""
    period = calendar.period_start(F.col("date"), grain).alias("periodo")
    return (sizes.groupBy(period).agg(_metric(metric).cast("long").alias("valor")))


def time_series_by_store(sizes: DataFrame) -> DataFrame:
    """Weekly baskets and units per store, with a display label."""
    period = calendar.period_start(F.col("date"), "semana").alias("periodo")
    return (sizes.groupBy(period, "store_id")
            .agg(F.count("*").alias("transacciones"), F.sum("units").cast("long").alias("unidades"))
            .select("periodo", "store_id",
                    F.concat(F.lit("Tienda "), F.col("store_id").cast("string")).alias("label"),
                    "transacciones", "unidades"))


def moving_average_7d(sizes: DataFrame, metric: str = "transacciones") -> DataFrame:
    """Daily series with the trailing seven-calendar-day average; missing
    days count as zero; null until six days after the first date."""
    daily = time_series(sizes, "dia", metric)
    day = F.unix_date(F.col("periodo"))
    trailing = Window.orderBy(day).rangeBetween(-6, 0)
    first = F.min(day).over(Window.partitionBy())
    return daily.select(
        "periodo", "valor",
        F.when(day - first >= 6, F.sum("valor").over(trailing) / F.lit(7.0))
        .cast("double").alias("media_movil"))


def weekday_week_counts(sizes: DataFrame) -> DataFrame:
    """Baskets by ISO year, ISO week and weekday."""
    d = F.col("date")
    return (sizes.groupBy(calendar.iso_year(d).alias("iso_year"), calendar.iso_week(d).alias("week"),
                          calendar.day_order(d).alias("day_order"))
            .agg(F.count("*").alias("transacciones"))
            .select("iso_year", "week", "day_order",
                    F.element_at(F.array(*[F.lit(n) for n in calendar.WEEKDAY_NAMES]),
                                 F.col("day_order") + 1).alias("dia"),
                    "transacciones"))


def weekday_rows(spark: SparkSession) -> DataFrame:
    """The seven weekdays, Monday first (a fixed dimension)."""
    names = F.array(*[F.lit(n) for n in calendar.WEEKDAY_NAMES])
    return spark.range(7).select(F.col("id").cast("int").alias("day_order"),
                                 F.element_at(names, F.col("id").cast("int") + 1).alias("dia"))


def weekday_week_pivot(sizes: DataFrame, iso_year: int = 2013) -> DataFrame:
    """Seven weekday rows by 53 ISO-week columns w01..w53 of baskets for one
    ISO year; null where a weekday has no basket in that week."""
    d = F.col("date")
    weeks = list(range(1, 54))
    # Count per (weekday, week) first; the pivot then reshapes at most
    # 7 x 53 aggregated rows instead of evaluating 53 columns per basket.
    cells = (sizes.where(calendar.iso_year(d) == iso_year)
             .groupBy(calendar.day_order(d).alias("day_order"), calendar.iso_week(d).alias("week"))
             .agg(F.count("*").alias("n")))
    counts = cells.groupBy("day_order").pivot("week", weeks).agg(F.first("n"))
    spark = sizes.sparkSession
    out = weekday_rows(spark).join(counts, "day_order", "left")
    return out.select("day_order", "dia",
                      *[F.col(str(w)).cast("long").alias(f"w{w:02d}") for w in weeks])
