"""Complete jobs: each reads the tables of a data folder and returns a DataFrame.

Every job function takes ``(spark, data_dir)``. Where a job's result can be
stated in SQL, the module keeps that SQL beside it as a ``*_SQL`` constant
(DuckDB dialect, over views named after the tables); the tests compare the
two.
"""
