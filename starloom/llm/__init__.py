"""Corpus preparation for language model training: filtering, deduplication, formatting and encoding."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
