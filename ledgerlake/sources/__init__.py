"""Readers for landed tables and files."""

import sys

from pyspark import cloudpickle

# Files are decoded on the executors; tasks carry the code they run.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
