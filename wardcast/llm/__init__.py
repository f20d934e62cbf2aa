"""Preparation of language-model training text: filters, deduplication, archives, counts and packing.

Nothing outside this subpackage imports it.
"""
