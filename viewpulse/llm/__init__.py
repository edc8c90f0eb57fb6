"""Preparation of language-model training data: filters, deduplication, mixing, packing, archives and search."""
