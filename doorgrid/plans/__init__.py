"""Predefined jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write tables also take an ``output`` location, defaulting to a scratch directory that
exists for the lifetime of the application. Each module has a companion ``<module>_sql`` with
brute-force DuckDB reference queries, which the tests use to validate the job results.
"""
