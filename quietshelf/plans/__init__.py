"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
