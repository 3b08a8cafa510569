"""Weekly retail sales forecasting on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``models`` the tree
learners and ``sources`` all file I/O. ``plans`` and ``streaming`` combine them
into jobs that take a SparkSession and a data directory.
"""

__version__ = "0.1.0"
