"""Spark jobs for the encoder and load cell readings of sheet-forming robots."""

import sys

from pyspark import cloudpickle

# Serialize the NumPy kernels with their tasks, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
