"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` holds the input tables as ``<table>.parquet``. A query that runs a streaming job or
writes tables uses a new directory under ``spark.checkpoint.dir`` and returns the written output.
Queries expressible in SQL have a reference SQL file alongside them; the tests compare the results.
"""
