"""Operators that prepare a text corpus for language-model training.

Each operator is a module of DataFrame functions; `queries` applies them to a directory of tables.
All operators follow these conventions:

- A document is a row with a `text` column and, where rows need an identifier, an integer `doc_id`.
- Null text is treated as an empty string, and input text is never truncated.
- Operators that add columns overwrite existing columns of the same name and preserve the rest.
- Words, windows and shingles are compared by 64-bit hashes, so results are exact barring a hash collision.
- `spark.sql.execution.arrow.maxBytesPerBatch` is lowered to about 4 MB unless the session already sets it.

Nothing else in keyloom imports this package.
"""
