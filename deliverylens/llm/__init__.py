"""Operators for preparing language-model training data.

Each module takes DataFrames and returns DataFrames; functions that run in
Python workers are shipped by value, so workers need only the third-party
libraries, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
