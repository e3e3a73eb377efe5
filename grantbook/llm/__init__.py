"""Operators that turn raw documents, pages and chat logs into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each task and does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
