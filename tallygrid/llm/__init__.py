"""Operators that prepare a text corpus for training a language model.

They take a DataFrame with an integer ``doc_id`` and a string ``text``. Nothing else in the library
depends on this package.
"""
