"""Operators that turn raw text into training data for language models.

Documents are rows with `doc_id` and `text`. Every operator reads only its documented columns, so
extra columns may have any name, and returns an empty result for empty input. `jobs` applies the
operators to a data directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
