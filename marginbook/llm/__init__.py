"""Text corpus preprocessing for language model training.

Operators take a DataFrame with a ``text`` column, plus an integer ``doc_id`` if they compare
documents with each other. Null text is treated as empty. Operators that add columns overwrite
input columns of the same names and preserve all others, regardless of name.
"""
