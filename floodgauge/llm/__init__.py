"""Operators that turn crawled pages and documents into training data for language models.

The rest of the library does not depend on this package. Its code is pickled by value and shipped
with each task, so executors need NumPy, pandas, PyArrow and xxhash, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
