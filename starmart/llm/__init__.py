"""Operators that prepare text and vectors for training language models.

Each module holds one operator on DataFrames; ``queries`` has ready-made jobs over the
``documents``, ``labels`` and ``embeddings`` tables.
"""
