"""Operators that turn raw pages and documents into training data for language models."""

from pyspark import cloudpickle

import deedbook

# Serialize this package's code with each task, so executors need only the third-party libraries installed.
cloudpickle.register_pickle_by_value(deedbook)
