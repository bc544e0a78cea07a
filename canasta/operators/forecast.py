"""Demand forecasts per store and product, for ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canasta.session import materialize

PERIOD_DAYS = 28
PERIODS = 12  # of history that a forecast looks at; older ones have next to no weight
SMOOTHING = (0.1, 0.2, 0.35, 0.5, 0.7, 1.0)  # weight of the newest period; 1 repeats it


def _smoothed(first: int, periods: int, weight: float) -> Column:
    """Exponentially weighted mean of the whole periods from ``first`` back."""
    shares = [weight * (1 - weight) ** k for k in range(max(0, min(periods, PERIODS) - first))]
    return sum((F.col(f"p{first + k}") * (s / sum(shares)) for k, s in enumerate(shares) if s), F.lit(0.0))


def forecast_product_demand(sizes: DataFrame, units: DataFrame) -> DataFrame:
    """Units of each product that each store will sell in the next 28 days.

    Returns store_id, product_id, unidades_recientes (the last 28 days),
    unidades_previas (the 28 before), prevision_prueba (a forecast of the last
    28 days from what came before) and prevision. Periods count back from the
    last purchase date of any store. Both forecasts are exponential smoothing
    over whole periods; its weight is the one that would have foreseen
    unidades_previas best, so the test period has no part in the choice."""
    dates = sizes.agg(F.max("date").alias("last"), F.datediff(F.max("date"), F.min("date")).alias("days")).first()
    if dates["last"] is None:
        periods = 0
    else:
        periods = (dates["days"] + 1) // PERIOD_DAYS
    back = F.floor(F.datediff(F.lit(dates["last"]).cast("date"), "date") / PERIOD_DAYS)
    counts = materialize(units.groupBy("store_id", "product_id").agg(
        *[F.count_if(back == k).alias(f"p{k}") for k in range(PERIODS + 2)]), "units-by-period")
    errors = counts.agg(*[F.sum(F.abs(F.col("p1") - _smoothed(2, periods, w))) for w in SMOOTHING]).first()
    weight = min(zip(errors, SMOOTHING), key=lambda e: (e[0] or 0.0, e[1]))[1]
    return counts.select("store_id", "product_id", F.col("p0").alias("unidades_recientes"), F.col("p1").alias("unidades_previas"),
                         _smoothed(1, periods, weight).alias("prevision_prueba"), _smoothed(0, periods, weight).alias("prevision"))
