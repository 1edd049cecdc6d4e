"""Operators that prepare LLM training data from raw text. The rest of the library doesn't depend on them."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy routines by value with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
