"""Readers and writers: store files, catalogue, ZIP deliveries, JSON blobs."""
