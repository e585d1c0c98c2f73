"""Word counts, catalogs, similarity search and author networks for e-book libraries on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
