"""Predefined jobs with the signature ``job(spark, data_dir) -> DataFrame``.

Each job reads tables from a dataset directory, composes the library's operators and streaming
jobs, and returns a result. Any output is written to a new directory in the shared workspace.
"""
