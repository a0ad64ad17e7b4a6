"""Text preprocessing operators for language model training.

Documents are rows with `doc_id` and `text` columns. Operators that add columns overwrite any
existing columns with the same names and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
