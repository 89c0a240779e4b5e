"""Batch jobs and reports. Each takes ``(spark, data_dir)`` and options, and returns a DataFrame.

Jobs that write data accept an ``output_dir``. If it is omitted, they write to a new directory
under ``spark.checkpoint.dir``, which makes the call a dry run.

Each module has a companion ``_sql`` module with equivalent DuckDB queries. Jobs never run these
queries; the tests use them as a reference implementation.
"""
