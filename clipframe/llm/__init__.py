"""Operators that prepare text corpora for training language models.

Nothing outside this package imports it.
"""
