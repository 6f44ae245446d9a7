"""Operators that prepare text corpora for training."""

import sys

from pyspark import cloudpickle

# Tasks carry the code they run, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
