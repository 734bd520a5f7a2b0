"""Collect, index and analyse exchange market data with Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few Python functions that run in tasks by value, so this package does not need to be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
