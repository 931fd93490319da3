"""Operators that turn a raw corpus into training data for language models.

Each operator reads only the columns listed in its docstring; other columns never affect it,
regardless of their names. Operators that filter or repeat documents preserve all input columns.
"""
