"""Batch jobs and reports.

Functions that take ``(spark, data_dir)`` run a job with its default parameters on a directory of Parquet
datasets. Each has a companion function that takes DataFrames, implements the logic and can be used with any table.
"""
