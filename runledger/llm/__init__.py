"""Text preprocessing for LLM training: filtering, deduplication, pseudonymisation and packing.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column and ignore all other
columns, regardless of name. Words are delimited by spaces and the characters U+0009 to U+000D.
"""
