"""Operators that prepare a text corpus for training language models.

Each module holds one operator; ``jobs`` applies them to whole tables. Nothing
outside this package imports it.
"""
