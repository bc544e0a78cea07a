"""Incremental processing of delivered store files with Structured Streaming."""
