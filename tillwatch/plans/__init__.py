"""Predefined queries. Each takes a SparkSession and the landing directory, and returns a DataFrame.

A query that wraps a job runs it against a new lake in the shared directory and returns the stored output.
"""
