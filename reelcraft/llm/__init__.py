"""Operators for preparing language-model training data.

Each module holds one operator and the query that applies it to a stored table.
Nothing else in the library imports this package.
"""
