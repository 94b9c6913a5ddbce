"""Operators that prepare a text corpus for training a language model.

Operators take DataFrames of documents with ``doc_id`` and ``text`` columns; ``jobs`` applies each
to a directory of tables. Unless an operator documents otherwise:

- Null text is treated as empty, and texts are never truncated.
- Empty input produces an empty result with the usual schema.
- Operators that add columns overwrite input columns of the same name and pass the rest through.
  Operators that return a new table ignore the columns they do not read.
- Results do not depend on row order, partitioning or task retries.
"""
