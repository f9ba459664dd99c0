"""Prebuilt pipelines that run on a directory of staged tables (see ``barhouse.sources.tables``).

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Pipelines that load or maintain
tables write to a new lake in the session's shared directory and read their result back from it.

Where a result can be expressed in SQL, a ``*_SQL`` constant next to the function holds the equivalent DuckDB
query. The tests check that both produce the same result.
"""
