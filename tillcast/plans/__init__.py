"""Batch jobs. Each takes a SparkSession and a data directory and returns its result as a DataFrame.

Jobs that publish files take an ``out_dir``, which defaults to a new scratch directory under
``spark.checkpoint.dir``. ``sql/`` contains the SQL reference implementations that the exact jobs are tested against.
"""
