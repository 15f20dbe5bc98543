"""Batch jobs.

Every job takes `(spark, data_dir)` and returns a DataFrame. Jobs that also write tables, reports
or models accept an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
A `NAME_sql` module is an independent DuckDB SQL reference implementation of `NAME`, used by the tests.
"""
