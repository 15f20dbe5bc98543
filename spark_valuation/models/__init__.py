"""The four price regressors.

Each follows the MLlib convention: `fit` takes a DataFrame with a `features` vector and a label, and the
fitted model's `transform` adds a `prediction` column. Any MLlib regressor is a drop-in replacement.
"""

import sys

from pyspark import cloudpickle

# Some of this package's code runs on executors. Pickling it by value ships it with each task, so the
# package does not have to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
