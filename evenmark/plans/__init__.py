"""Batch jobs. Each takes a Spark session and the data directory and returns its main result.

Jobs that also write files take an ``out_dir``. If it is omitted, they write under ``spark.checkpoint.dir``.
"""
