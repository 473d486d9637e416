"""Batch jobs and reports.

Each module contains the DataFrame transformations for one topic, followed by the named queries
that apply them to a directory of Parquet tables. A named query takes ``(spark, data_dir)``.
"""
