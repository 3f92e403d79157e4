"""Operators that prepare text corpora for training language models.

``jobs`` holds them as named jobs over the tables ``documents``, ``labels``
and ``embeddings``; the other modules hold the operators themselves, which
work on any DataFrame with the documented columns.
"""
