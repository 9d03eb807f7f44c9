"""Operators that prepare a corpus of documents for training language models.

Every operator takes a DataFrame with ``doc_id`` (long) and ``text``. Other columns are ignored or passed through,
regardless of their names. Texts are never truncated, and empty input gives an empty result. Nothing else in
the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors need numpy and pyarrow but not this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
