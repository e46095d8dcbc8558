"""Text and embedding preprocessing for LLM training: filtering, deduplication, scoring and packing."""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need NumPy and Arrow but don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
