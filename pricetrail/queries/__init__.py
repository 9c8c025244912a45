"""Built-in jobs that run on a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs write any output to a new scratch workspace, so the data directory is never modified.
"""
