"""Text corpus preparation for language model training: filtering, deduplication, tokenization and packing.

Nothing else in the library imports this package. See ``README.md`` in this directory for its operators.
"""
