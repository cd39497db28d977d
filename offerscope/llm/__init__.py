"""Operators that prepare text, vectors and web pages for training language models.

Each module holds one operator over DataFrames; ``jobs`` applies them to a
folder of tables.  The functions that run in Python workers are pickled by
value, so a cluster needs no copy of this package on its executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
