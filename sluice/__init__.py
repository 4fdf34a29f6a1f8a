"""sluice: event-stream processing as Spark DataFrame jobs.

Operators are plain functions from DataFrame to DataFrame (usable with
``df.transform``). Batch and streaming inputs share the same operators where
Spark allows it; order-sensitive operators take an explicit time column and a
tiebreak column, because a DataFrame has no arrival order.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pandas UDFs, mapInPandas functions and stateful processors defined in this
# package are pickled with their code, so Python workers that cannot import
# the package (it is not installed on them, or not on their path) still run
# them. Where the package is installed this only makes the payload larger.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
