"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the tables in :data:`roadflow.schemas.TABLE_SCHEMAS`. Queries that run a job
write to new folders in the shared scratch space and return the output read back from them. Queries
expressible in SQL have a SQL file of the same name alongside them; see :mod:`roadflow.plans.catalog`.
"""
