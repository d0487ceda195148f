"""Operators that prepare text corpora for language-model training. Nothing else in the library depends on them.

Unless documented otherwise, operators treat null text as empty, process duplicate rows like any other row, return
an empty DataFrame for empty input, and overwrite input columns that share a name with their output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
