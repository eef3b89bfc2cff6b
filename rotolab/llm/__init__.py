"""Text operators for preparing language-model training data.

Functions that run inside tasks are sent to the workers by value, so executors
need Python, numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
