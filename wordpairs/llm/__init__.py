"""Operators that turn a corpus of documents into training data for language models.

Unless documented otherwise:

- operators read the columns `doc_id` (an integer) and `text`;
- null text is treated as an empty string, and text is never truncated;
- each input row is a separate document, even if its id is null or the row is a duplicate;
- other columns are ignored, regardless of name. Filters pass them through unchanged and reports drop them;
- empty input produces an empty result.
"""
