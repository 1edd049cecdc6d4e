"""DataFrame transformations shared across jobs."""

import sys

from pyspark import cloudpickle

# Pickle the numpy routines that run inside tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
