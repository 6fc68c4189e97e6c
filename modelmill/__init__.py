"""Training data preparation, model training, evaluation and release gating on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value so executors need only NumPy and Arrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
