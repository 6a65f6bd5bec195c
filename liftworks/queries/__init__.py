"""Predefined queries that run the operators and jobs against a data directory.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame, where ``data_dir``
holds the input tables as ``NAME.parquet``. The data directory is never modified. Queries that write
use a new temporary directory that exists for the lifetime of the application. To persist that
output, call the job in ``liftworks.plans`` or ``liftworks.streaming`` with your own paths.

``sql/NAME.sql`` is an independent reference implementation of a query in DuckDB SQL.
"""
