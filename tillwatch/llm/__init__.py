"""Text preprocessing for language model training: filtering, deduplication, scoring, mixing and packing.

The operators take documents with an integer ``doc_id`` and a ``text`` column. Null text is treated as empty, and
words are split on ASCII whitespace. Nothing else in the library imports this package.
"""
