"""Operators that turn raw documents, web pages and vectors into training data.

Each module holds one operator with a general interface (DataFrames in, DataFrames out);
`queries` applies them to whole tables.
"""
