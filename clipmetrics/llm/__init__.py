"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package. Each module holds one operator on DataFrames; ``jobs``
applies them to the tables ``documents``, ``benchmark``, ``pages`` and ``conversations`` of a folder.
"""
