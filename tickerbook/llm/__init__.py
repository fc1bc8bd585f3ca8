"""Operators for preparing language-model training data: deduplication, filters, vectors, tokens."""
