"""Gapless numbers inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2... within each group, the same on every run.

    A group is dealt by a hash of the order columns into as many parts as
    Spark shuffles into, numbered part by part and shifted by the sizes of
    the parts before, so no task sorts a whole group. ``rows`` is read
    twice: pass a written table.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    sizes = dealt.groupBy(*group, "_part").agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.partitionBy(*group).orderBy("_part")) - F.col("_size")
    shifts = sizes.select(*[F.col(c).alias(f"_{c}") for c in group], F.col("_part").alias("_of"), before.alias("_shift"))
    place = F.row_number().over(Window.partitionBy(*group, "_part").orderBy(*order)) - 1
    same: Column = F.col("_part") == F.col("_of")
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return dealt.withColumn("_place", place).join(shifts, same).withColumn(name, F.col("_place") + F.col("_shift")).drop(
        "_part", "_place", "_of", "_shift", *[f"_{c}" for c in group])
