"""Predefined jobs that connect the input tables to the operators.

Every batch job takes ``(spark, source, run)`` and returns a DataFrame. ``source`` is a directory of Parquet
tables or a mapping of DataFrames, and ``run`` holds the settings. Jobs that write output also
take ``output_dir`` and return the data read back from it.
"""
