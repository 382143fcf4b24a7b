"""Ingest, validate and analyse market candles on Spark."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
