"""Operators that turn a text corpus into training data for language models.

They take a DataFrame of documents with ``doc_id`` and ``text`` columns. Nothing else in the library
imports this package.
"""
