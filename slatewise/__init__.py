"""Fantasy-sports and betting-market analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that executors can run the NumPy helpers used in tasks without installing this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
