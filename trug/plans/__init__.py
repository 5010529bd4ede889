"""Predefined queries over the flora dataset, which records which plants grow in which states.

For mining, a plant is a basket and its states are the items. For clustering, a state is a binary vector over
plants. Each query takes a SparkSession and the input table directory, and returns a DataFrame.
Queries that persist data write to a new directory under the session's checkpoint directory.

Each ``<topic>_sql`` module provides DuckDB reference queries that the tests use to verify ``<topic>``.
"""
