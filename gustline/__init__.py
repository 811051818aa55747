"""Spark jobs for the telemetry of a fleet of weather stations."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
