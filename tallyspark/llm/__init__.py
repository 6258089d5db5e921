"""Operators that prepare text for training language models.

Each module holds one operator as a function from DataFrames to a DataFrame and,
where it has one, the query that applies it to a folder of tables. Nothing else in
the library imports this subpackage.
"""
