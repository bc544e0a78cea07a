"""Connected components of links kept as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canasta.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: (node, component).

    ``links`` has columns a and b of one orderable type; the component is
    the smallest node of the group. Large-star and small-star steps take
    turns: each points a node's neighbours at the smallest one, with a
    grouped minimum and a join, so no node's neighbours are ever gathered
    in one place. Every step is written, which cuts the lineage.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        edges = materialize(both.where("b > a").join(low, "a").where("b <> low")
                            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "large-star")
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = materialize(edges.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                            .union(low.select("a", "low")).distinct(), "small-star")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
