"""Predefined queries over a folder of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. If a query runs a job that writes output,
it gives the job a new folder under ``spark.checkpoint.dir`` and builds its result from that output.
"""
