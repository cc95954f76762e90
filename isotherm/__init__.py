"""Spark jobs that build a climate data lake and analyse it."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
