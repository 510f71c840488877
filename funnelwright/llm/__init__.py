"""Operators that turn raw text into training data: extraction, filtering, deduplication, mixing and sharding.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so they are serialized with each task and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
