"""Operators for preparing text corpora: cleaning, deduplication, scans, sharding and tokens."""
