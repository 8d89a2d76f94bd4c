"""Operators that turn a corpus of documents into training data for language models.

Documents have ``doc_id`` and ``text`` columns. Both are nullable, and duplicate rows are allowed.
Nothing outside this subpackage depends on it.
"""
