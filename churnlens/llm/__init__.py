"""Preparation of training text: deduplication, filtering and packing of large document tables."""
