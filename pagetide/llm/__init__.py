"""Operators that turn a corpus of ingested text into training data for language models.

Each takes a DataFrame of *documents* with the columns ``doc_id`` and ``text``. Unless documented otherwise:

- the output has one row per input row, including duplicate rows, duplicate ids and null ids;
- null text is treated as empty, and long text is never truncated;
- extra columns are ignored, regardless of their names;
- empty input produces empty output.

Nothing else in the library imports this subpackage.
"""
