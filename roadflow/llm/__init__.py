"""Operators that prepare text corpora and embeddings for language-model training.

Each module holds one operator as a function of DataFrames; ``jobs`` applies them to the
``documents`` and ``embeddings`` tables of a data folder.
"""
