"""Operators that prepare text collections for training: deduplication, quality
and language scores, URL lists, packing, nearest neighbours, sharding, mixing."""
