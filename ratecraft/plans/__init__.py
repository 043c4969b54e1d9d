"""Whole jobs: each reads the rating tables from a folder and returns a result.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
file per table (``ratings``, ``movies``, ``rating_lines``, ``movie_lines``).
Jobs that persist results write under ``spark.checkpoint.dir``.
"""
