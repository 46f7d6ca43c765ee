"""Operators that turn raw documents into training data for language models.

Each operator takes DataFrames and returns a DataFrame. ``queries`` applies them to the tables in a
data directory. Nothing else in the library depends on this package.
"""
