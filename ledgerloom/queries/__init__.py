"""Predefined queries: functions that take ``(spark, folder)`` and read a folder of Parquet extracts.

Queries that run a job use a temporary lake in the session's shared checkpoint directory and return the job's output.
Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL; the tests compare their results.
"""
