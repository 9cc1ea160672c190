"""Operators that turn a text corpus into training data for language models.

Operators read only the specified columns, so extra input columns cannot collide with internal
column names. Each operator documents how it handles nulls, empty strings and duplicates.
"""
