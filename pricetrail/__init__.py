"""Build and monitor price histories of marketplace listings with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few numpy helpers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
