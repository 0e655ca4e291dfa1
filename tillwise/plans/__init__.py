"""Batch jobs.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Settings are keyword
arguments; jobs that publish tables accept ``warehouse_dir`` and default to a temporary warehouse. The
transformations defined alongside the jobs take and return DataFrames and can be used independently.
"""
