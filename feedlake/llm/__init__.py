"""Operators for preparing language-model training data.

Each module holds one operator over a table of documents or vectors:
de-duplication of lines, passages and whole documents, secret scanning,
quality rules and a language-model classifier, token counting, mixing,
packing, and exact vector search.  ``jobs`` applies them to stored tables.
"""
