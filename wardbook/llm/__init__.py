"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with ``doc_id`` and ``text``. Nothing else in the library depends on them.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
