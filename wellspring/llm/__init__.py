"""Operators for preparing training text: filters, deduplication, mixing, tokens, archives and search."""
