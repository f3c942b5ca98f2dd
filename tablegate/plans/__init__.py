"""Built-in jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that publish outputs also take a ``workspace`` directory to write to. Rerunning with the same
workspace resumes from its existing state; without one, the job starts from scratch in the
cluster's shared checkpoint directory. Each module has a matching ``*_sql`` module with DuckDB
reference queries that the tests compare the jobs against.
"""
