"""Spark jobs for movie similarity, land-change modelling and land-cover rasters."""

import sys

from pyspark import cloudpickle

# Pickle by value to serialise the NumPy helpers with their tasks, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
