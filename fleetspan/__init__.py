"""Machine availability analytics on Apache Spark.

A *trace* lists the intervals during which machines were up or down. This package aggregates a trace
into per-machine *profiles* (active hours per day over the observed span), determines which machines
*qualify* as reliable, and computes fleet-wide statistics.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few NumPy helpers that run inside tasks are serialized with the task,
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
