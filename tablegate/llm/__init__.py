"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, each operator handles edge cases as follows:

- It returns one row per input row, so duplicate rows are preserved, a null ``doc_id`` stays null,
  and empty input produces an empty DataFrame with the usual schema.
- Null text is treated as an empty string. Text is never truncated. Invalid UTF-8 bytes are decoded
  as U+FFFD.
- When selecting by the smallest ``doc_id``, nulls sort last.
- Other columns are ignored, regardless of name. Those listed in ``carry`` are passed through
  unchanged, unless an output column with the same name replaces them.
"""
