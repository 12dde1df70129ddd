"""Operators that turn a raw corpus into training data for language models.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Each operator documents whether
other columns are ignored or passed through. An output column overwrites an input column of the same name.
"""
