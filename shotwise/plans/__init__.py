"""Batch jobs.

Every job takes a SparkSession and the input table directory and returns a DataFrame. Jobs that write
output also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules contain the DuckDB reference queries that the tests compare job results against.
"""
