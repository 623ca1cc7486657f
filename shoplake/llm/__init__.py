"""Operators that prepare text corpora for training language models.

Each module holds one operator: it takes DataFrames and column names and
returns a DataFrame. ``queries`` applies every operator to a folder of tables.
Nothing outside this package imports it.
"""
