"""Prepare, train, release, serve and monitor a clinical text triage model on Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few helpers that run in Python workers are serialized with their tasks
# and executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
