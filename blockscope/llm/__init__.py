"""Operators for preparing text corpora: deduplication, quality, personal data, tokenising, packing, search."""
