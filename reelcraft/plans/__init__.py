"""Whole jobs and named queries. Each query is a function of
``(spark, tables_dir)`` that reads stored tables and returns a DataFrame."""
