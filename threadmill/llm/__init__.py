"""Operators that turn crawled pages and documents into training data for language models.

Nothing else in Threadmill imports this subpackage. Its executor-side functions are pickled by
value, so executors need the third-party libraries but not Threadmill itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
