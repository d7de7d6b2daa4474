"""Operators for preparing text corpora: filtering, deduplication, privacy, packing, archives."""
