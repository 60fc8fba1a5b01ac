"""Operators for preparing text corpora for language-model training.

Each module holds one operator as ``DataFrame -> DataFrame`` functions and the
query that applies it to the ``documents`` table of a folder.
"""
