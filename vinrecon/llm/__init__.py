"""Operators for preparing text corpora: archives, filtering, deduplication, tokens, packing."""
