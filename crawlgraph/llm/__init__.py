"""Preparation of language-model training data: extraction, filtering, deduplication, tokenization and archiving.

The rest of the library does not depend on this package.
"""
