"""PySpark jobs for fault detection in vehicle scanner logs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the numpy helpers with each task so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
