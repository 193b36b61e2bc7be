"""Operators that prepare text for training language models: deduplication,
tokenising, language identification, scoring, search, mixing and formatting.

Each module has its operator, a function from DataFrames to a DataFrame, and
a ``run_*`` function that applies it to a table in a folder of Parquet tables.
"""
