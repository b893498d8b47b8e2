"""Operators for preparing text corpora: sharding, filtering, deduplication, packing, search, encoding."""
