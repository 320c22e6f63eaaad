"""LLM training data preparation: extraction, cleaning, deduplication, tokenization and export.

Nothing else in the library depends on this package.
"""
