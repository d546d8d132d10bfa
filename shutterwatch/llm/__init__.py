"""Operators that turn a raw text corpus into training data for language models.

This package uses the library's shared runtime helpers. The rest of the library does not import from it.
"""
