"""Operators that turn a corpus of documents into training data for language models.

Each takes a DataFrame with a ``text`` column, plus an integer ``doc_id`` if it needs to identify
documents. ``queries`` applies them to a data directory with their production settings.
"""
