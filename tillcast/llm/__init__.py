"""Operators that prepare text for training language models.

Unless documented otherwise, operators take documents with an integer ``doc_id`` and a ``text``. Null text is
treated as empty, null or duplicate ids pass through, and other columns are never read. Operators that add
columns overwrite those of the same name; operators that filter or rewrite preserve all columns.
"""

import sys

from pyspark import cloudpickle

from tillcast import errors

# Pickle by value to ship the code with each job, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
