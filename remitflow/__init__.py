"""Payment-stream settlement and analytics on Spark DataFrames.

The few steps that run Python inside tasks (``mapInPandas`` and
``applyInPandas``) send their functions to the executors by value, so a job
runs without installing this package on every executor.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
