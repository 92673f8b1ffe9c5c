"""Predefined jobs and reports over a directory of weather tables.

Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that produce output
write it to a new scratch directory, then read it back and return it.
"""
