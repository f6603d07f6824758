"""Predefined queries: ``query(spark, folder)`` returns a DataFrame from a folder of input tables.

Queries that write tables use shared scratch space and read their results back from it; the jobs
in :mod:`matinee.plans` take a persistent location instead. Streaming queries process all
available messages and return their final table.

Each module's ``*_sql`` counterpart holds the reference DuckDB SQL that the tests compare against.
"""
