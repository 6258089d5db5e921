"""The analyses: epidemic reports (``epidemic``) and cricket matches (``cricket``).

Each analysis is a function of DataFrames followed by a ``*_SQL`` constant that
states the same result in DuckDB SQL over the tables under their own names.
"""
