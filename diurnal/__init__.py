"""Analyse daily weather patterns across station networks with Spark: profiles, monthly clusters, pleasant stations."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so that executors need NumPy and
# Arrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
