"""Predefined queries, each a function that takes a SparkSession and the directory of input tables.

A query passes tables to an operator or a job and returns a DataFrame. Queries that run a job give it a
new directory in the shared workspace and return the output written there. Where a result can be expressed
in SQL, a `*_SQL` constant next to the query holds the DuckDB equivalent, and the tests assert that they match.
"""
