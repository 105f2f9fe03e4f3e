"""Operators that turn a raw corpus into training data for language models.

Unless documented otherwise, an operator takes a DataFrame with a `text` column, preserves all rows
and columns, and adds its own columns, overwriting any with the same name. Null text is treated as
empty.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
