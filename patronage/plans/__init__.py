"""Batch queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that also write a table take an ``output_dir``; see :class:`patronage.sources.store.Store`.
"""
