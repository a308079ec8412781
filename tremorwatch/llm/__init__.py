"""Preparation of text corpora and embeddings for language-model training.

Every operator takes a DataFrame with at least ``doc_id`` and ``text`` (or the columns its
docstring names), reads only those columns, and returns a DataFrame of its own columns, so extra
columns of the input never clash with its results.
"""
