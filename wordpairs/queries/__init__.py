"""Predefined queries. Each takes a SparkSession and a folder of input tables, and returns a DataFrame."""
