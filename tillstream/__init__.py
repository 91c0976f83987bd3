"""Order analytics on Spark: a raw archive, daily batch views, real-time counters and the metrics served from them."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value so its code ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
