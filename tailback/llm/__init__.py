"""Text preprocessing for LLM training: filtering, deduplication, data mixing and tokenization.

The rest of the library does not import this package, so it can be left out of an installation.
"""
