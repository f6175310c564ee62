"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions from DataFrame to DataFrame; nothing
else in the package imports this subpackage. ``jobs`` applies them to stored tables.
"""
