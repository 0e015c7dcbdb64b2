"""Operators for preparing language-model training data, as Spark jobs.

Functions of this package that run in Python tasks are sent to the executors by value, so
workers need the libraries they use (numpy, pyarrow, xxhash) but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
