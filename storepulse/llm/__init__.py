"""Operators that prepare documents and embeddings for language-model training.

Each module holds one operator with its own interface; ``queries`` applies them
to the ``documents`` and ``embeddings`` tables of a folder. Rows whose id is null
are left out by every operator, and a null text counts as an empty one.
"""
