"""Each corpus operator over the whole tables of a folder.

Functions take (spark, tables_dir), the folder that holds
documents.parquet, pages.parquet, benchmark.parquet and labels.parquet, and
return one row per document, page, piece, span or filter step. Held-out parts are folds by CRC-32 of
the decimal id. The packing query reads the tokenizer from the folder that
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canasta.llm import (contamination, fill_in_middle, filter_audit, fingerprints, language, language_model, main_text,
                         near_duplicates, packing, repeated_passages, secret_scan, sharding, warc_bundles)
from canasta.session import scratch_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _held_out(folds: int) -> Column:
    """Whether a document is in the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 1, F.lit(False))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each text under a model of the other four folds' texts."""
    documents = _table(spark, tables_dir, "documents")
    scored = language_model.score_texts(documents, documents.where(~_held_out(5)))
    return scored.select("doc_id", _held_out(5).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def find_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return repeated_passages.repeated_passages(_table(spark, tables_dir, "documents"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move documents from shards by source to 40 shards of equal bytes, and read the new files back."""
    documents = _table(spark, tables_dir, "documents").select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return sharding.rewrite_shards(documents, scratch_path(spark, "shards"), ["_file", "_row"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint each document and an edited version of it."""
    return fingerprints.fingerprint_versions(_table(spark, tables_dir, "documents"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their word shingles."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages inside each document."""
    return contamination.find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learnt from the labels of two of three folds."""
    documents = _table(spark, tables_dir, "documents")
    model = language.learn_languages(documents.where(~_held_out(3)).select("text", "lang"))
    return language.identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", _held_out(3).alias("held_out"), "lang_pred", "score", "rejected")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages into WARC bundles and read every record back."""
    return warc_bundles.archive_and_read_back(_table(spark, tables_dir, "pages"))


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    return main_text.extract_main_text(_table(spark, tables_dir, "pages"))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: how many of each known form, and all places."""
    def places(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s.kind != "guess")
    return secret_scan.find_secrets(_table(spark, tables_dir, "documents")).select(
        "doc_id", *[count(kind) for kind in secret_scan.KINDS],
        F.sha2(places(known), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))


def audit_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from each language, in every order."""
    return filter_audit.audit_filters(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def make_fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill-in-middle examples of all documents, and the texts rebuilt from them, as digests."""
    return fill_in_middle.fill_in_middle(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n", "form", F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
