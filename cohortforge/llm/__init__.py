"""Text preprocessing for LLM training: filtering, deduplication, mixing, packing and chat formatting."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with task closures and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
