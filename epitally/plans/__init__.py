"""Batch jobs, grouped by purpose.

Each job takes ``(spark, inputs)`` and returns a DataFrame; ``inputs`` is either the directory of
input tables or a mapping from table names to DataFrames. Jobs that write output also take
``work_dir``, the directory for their tables and state, which defaults to a new directory under
``spark.checkpoint.dir``. Each group's ``expected_sql`` module provides an independent reference
implementation in DuckDB SQL, and the tests compare the results.
"""
