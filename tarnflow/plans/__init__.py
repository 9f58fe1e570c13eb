"""Batch jobs and reports, with one package per data lake layer.

Reports take and return DataFrames; jobs take lake tables. Each package's ``queries`` module runs
them on a directory of Parquet tables, and its ``.sql`` files contain the equivalent SQL queries.
"""
