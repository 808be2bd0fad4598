"""Batch jobs and reports for the sales feed.

Functions that take ``(spark, data_dir)`` are predefined queries over a directory of input tables.
Each ``*_sql`` module holds the DuckDB reference queries used to test the corresponding module.
"""
