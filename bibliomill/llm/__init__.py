"""Operators that turn a raw corpus into training data: scoring, deduplication, decontamination and mixing.

Nothing else in the library depends on this package.
"""
