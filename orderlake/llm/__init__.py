"""Text corpus preprocessing for language model training.

Each operator has its own module, and ``queries`` applies them to the corpus tables.
Row-level operators are column functions, so they require no shuffle and cannot cause column name
collisions. The remaining operators read only the specified columns and return a new
DataFrame.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
