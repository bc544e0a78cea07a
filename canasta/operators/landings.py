"""Where files of the checkout tills landed, and which came more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reland_audit(landings: DataFrame) -> DataFrame:
    """One row per source file: its senders, landings, places, first and last
    landing, and versions (distinct contents by MD5, in either case).

    Names are compared as written; landings without a source file are left out."""
    return landings.where("source_file is not null").groupBy("source_file").agg(
        F.array_sort(F.collect_set("sender")).alias("senders"), F.count("*").alias("landings"),
        F.array_sort(F.collect_set("landed_path")).alias("landed_paths"),
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"),
        F.count_distinct(F.lower("content_md5")).alias("versions"))


def repeating_senders(audit: DataFrame) -> DataFrame:
    """Senders by the number of their files that landed more than once."""
    return audit.where("landings > 1").select(F.explode("senders").alias("sender")).groupBy("sender").agg(
        F.count("*").alias("files"))
