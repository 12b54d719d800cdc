"""Entry points that run the jobs and reports against a dataset directory.

Every plan is a function of ``(spark, data_dir)`` that returns a DataFrame. Plans never modify
the dataset: those that write tables use an isolated workspace. Each plan module has a matching
``*_sql`` module with equivalent DuckDB queries, and the tests compare their results.
"""
