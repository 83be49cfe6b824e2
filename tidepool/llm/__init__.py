"""Operators that prepare text corpora for training language models.

Each module is one operator with its own general interface; ``jobs`` applies
them to whole tables.  Nothing outside this subpackage imports it.
"""
