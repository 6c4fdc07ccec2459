"""Text preprocessing for LLM training: filtering, deduplication, redaction and tokenization.

Nothing else in the library depends on this package.
"""
