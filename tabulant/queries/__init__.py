"""The service's predefined queries.

Each query is a function of ``(spark, data_dir)``, where ``data_dir`` contains the tables as
``<name>.parquet``. Queries that write output use a new folder in the shared workspace. The
``*_sql`` modules provide independent DuckDB SQL reference implementations for the tests.
"""
