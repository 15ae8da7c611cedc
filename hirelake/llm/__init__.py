"""Operators that turn a text corpus into training data for language models.

The operators take and return DataFrames; ``queries`` applies each to the tables at a location with production
settings. Task code is pickled by value, so executors need NumPy, PyArrow and tiktoken but do not need this
package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
