"""The unit-category fact table: one row per unit and category reached."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canasta.functions.cleaning import UNCATEGORIZED
from canasta.sources.catalog import clean_links


def unit_facts(units: DataFrame, links: DataFrame, categories: DataFrame) -> DataFrame:
    """Units joined to their distinct known category links. A product with
    two linked categories gives two rows per unit; an uncategorised unit
    gives one row with a null category_id and 'SIN CATEGORIA'."""
    known = clean_links(links, categories)
    return (units.join(known, "product_id", "left")
            .select("transaction_id", "date", "store_id", "customer_id", "product_id",
                    "category_id",
                    F.coalesce("category_name", F.lit(UNCATEGORIZED)).alias("category_name")))
