"""Operators that turn a corpus of documents into training data for language models.

A document table has ``doc_id`` and ``text`` columns. The following rules apply to all operators;
each operator's docstring covers its own edge cases:

- Texts are never truncated. Null text is treated as an empty string.
- Other columns are never read, so their names cannot collide with output columns.
- Rows with a null or duplicate ``doc_id`` are processed normally, and each produces a result.
- Empty input produces an empty result with the usual schema.
- Results do not depend on row order or partitioning.

Words and word n-grams are compared by their 64-bit hashes.
"""
