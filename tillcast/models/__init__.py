"""Tree learners.

A fitted model is a DataFrame with one row per tree, saved as Parquet and applied as a SQL expression.
``training`` fits models, ``prediction`` applies them and ``store`` persists them.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the required code with each job, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
