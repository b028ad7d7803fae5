"""Operators that prepare text corpora for language-model training.

Functions of this package that run in Python workers travel by value, so executors need NumPy and Arrow
but no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
