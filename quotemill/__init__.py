"""Quotemill: ingest, clean, cluster and forecast hourly market quotes on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few functions that run in Python workers are serialized with their
# tasks and the package doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
