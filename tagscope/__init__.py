"""Spark jobs for movie ratings and tags, word counts, and benchmark evaluation of models."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that helpers running in Python workers are serialized with their tasks and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
