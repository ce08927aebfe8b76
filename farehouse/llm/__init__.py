"""Operators that turn a text corpus into training data for language models.

Operators take *documents*: a DataFrame with an integer ``doc_id``, a string ``text`` and any other columns.
The following conventions apply to all of them; see each operator's docstring for specifics.

- Null text is treated as an empty string, and text is never truncated.
- A *word* is a sequence of characters other than ASCII whitespace.
- *Earlier* means a lower ``doc_id``. Null ids sort last, and ties are broken by a hash of the text.
- An output column overwrites any input column of the same name. No other column names are reserved.
- Empty input produces an empty result with the usual schema.

Intermediate tables are written under ``spark.checkpoint.dir``, so results survive the loss of an executor.
"""
