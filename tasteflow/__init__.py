"""Movie recommendation and rating analytics as Spark DataFrame jobs."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
