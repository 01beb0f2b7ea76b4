"""Operators that prepare crawled text for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame, and
a thin ``(spark, data_dir)`` query that applies it to a whole table. Nothing
outside this subpackage imports it.
"""
