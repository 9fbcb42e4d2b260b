"""Sepsis onset cohorts, vital-sign features and risk models on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few functions that run on executors are shipped with the job and
# the package does not need to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
