"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that persist results also take an `output_dir`, which defaults to the application's work directory.
Each `*_sql` module holds the DuckDB reference queries that the tests compare the corresponding jobs against.
"""
