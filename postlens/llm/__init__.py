"""Operators that prepare training text: filtering, near-duplicate removal, archives,
vector search, token files, source mixing, text classifiers, spelling and search.

Functions of this package travel to the executors by value, so these need no copy of it."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
