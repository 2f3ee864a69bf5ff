"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to DataFrames with
its parameters as arguments. ``jobs`` applies them to a folder of tables.
Nothing outside this subpackage imports it.
"""
