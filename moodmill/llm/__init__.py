"""Corpus preparation for language model training: filtering, deduplication, mixing, scoring and output.

Nothing else in the library imports this package.
"""
