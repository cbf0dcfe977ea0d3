"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames of documents or pages and the
query that applies it to a folder of tables.  Nothing outside this package
imports it.
"""
