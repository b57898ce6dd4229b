"""Batch jobs and reports, with one package per subject area.

Each package's modules take and return DataFrames and tables. Its `queries` module runs them against
a directory of input tables, through functions that take `(spark, data_dir)`. Queries that write
also accept a `work_dir`, which defaults to a scratch directory kept for the application's lifetime.
"""
