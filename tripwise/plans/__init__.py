"""Reports, checks and loading jobs.

Each report is a function of DataFrames with its constants as keyword defaults, and
each has a ``*_job(spark, data_dir)`` companion that reads a dataset folder and runs
it.  Reference SQL (DuckDB dialect, over views named like the tables) sits beside the
reports it describes, as ``*_SQL`` constants; the tests run both and compare.
"""
