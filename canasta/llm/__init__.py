"""Preparing text corpora for language models: deduplication, cleaning,
scoring, packing, sharding and archiving of documents and web pages."""
