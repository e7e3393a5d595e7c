"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames of documents, pages or
vectors; ``queries`` applies them to the tables of one folder. Nothing else
in the library depends on this package.
"""
