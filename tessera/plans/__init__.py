"""End-to-end jobs over the raw tables.

Each job is a function ``(spark, base)`` where ``base`` is the folder holding
the tables as ``<name>.parquet``; it returns a DataFrame.  Jobs that persist
results write them under the session's workspace and return the written
table.  Reference SQL for DuckDB sits beside a job as a ``*_SQL`` constant
wherever SQL can state the exact result.
"""
