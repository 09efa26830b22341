"""Readers for report files, download directories, input tables and databases."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that the library does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
