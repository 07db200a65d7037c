"""Expose each job and report as a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a directory of exported tables (see ``dataset.Dataset``) and is treated as read-only. Jobs write any
output to a new store in the shared scratch directory, so these functions are safe for test runs on a copy of real data.

The ``*_sql`` modules provide independent DuckDB SQL reference implementations that the tests compare results against.
"""
