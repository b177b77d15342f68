"""Batch jobs over the project's tables. Each takes a SparkSession and the folder that
holds the tables and returns a DataFrame, leaving the action to the caller."""
