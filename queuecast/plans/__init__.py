"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns its result as a DataFrame. Jobs that
persist tables also take `store_dir`, which defaults to a new directory under `spark.checkpoint.dir`.

A `.sql` file next to a job holds the equivalent DuckDB query, and the tests compare the two results.
"""
