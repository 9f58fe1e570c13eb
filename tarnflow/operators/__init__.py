"""Generic DataFrame operators, independent of the event and user data models."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value with each task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
