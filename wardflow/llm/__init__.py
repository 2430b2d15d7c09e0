"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this subpackage. Unless its docstring says otherwise, each
document operator follows these conventions:

- It returns one row per input row, including duplicates, with its result columns appended. An
  input column with the same name as a result column is replaced. Empty input gives empty output.
- Texts are processed in full, and null text is treated as empty. Text rewrites preserve nulls.
- IDs are integers, and null IDs sort last. Rows with the same ID and text are treated as one
  document and get the same result.
"""
