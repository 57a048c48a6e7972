"""Predefined jobs. Each takes a SparkSession and a source data directory and returns a DataFrame.

Jobs that write output also take an `output_dir`. If it is omitted, they write to a new
subdirectory of the session's checkpoint directory.
"""
