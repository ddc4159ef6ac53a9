"""Operators that turn raw web text into training data: filter, deduplicate, decontaminate, score and mix."""

import sys

from pyspark import cloudpickle

# Functions of this package run inside Python workers; shipping them by value
# lets executors run them without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
