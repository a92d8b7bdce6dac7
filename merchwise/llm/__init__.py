"""Preparing text corpora and embeddings for language-model training.

Every operator takes DataFrames and column names and returns a DataFrame;
``jobs`` applies them to the ``documents``, ``pages`` and ``embeddings``
tables of a folder.
"""
