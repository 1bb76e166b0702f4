"""Operators that turn a large corpus of texts, web pages and vectors into training data.

Nothing else in the library depends on this package. ``queries`` applies each operator to a
directory of tables. See this package's README.md for how each operator scales.
"""
