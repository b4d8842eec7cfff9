"""Operators that prepare text corpora and embeddings for training language models.

Each module holds one operator with a general interface (``DataFrame`` in,
``DataFrame`` out) and, at its end, the job that applies it to the tables of
a folder.  Nothing else in the library depends on this package.
"""
