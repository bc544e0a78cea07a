"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on what the stage
before it kept. All but the last return documents with their columns; the
last returns where each piece of a document goes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from canasta.llm import contamination, language, near_duplicates, packing, repeated_passages
from canasta.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts in no language that the labels know, and texts without a letter."""
    return language.keep_known_languages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its shingles."""
    return near_duplicates.keep_one_of_each(docs, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has."""
    return repeated_passages.without_repeated_passages(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    return contamination.without_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder. Each stage's result is
    written to the shared checkpoint folder and read by the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
