"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, operators preserve all input rows and columns and append their results
as new columns. An input column with the same name as an output column is overwritten; no other
name collisions are possible. Null text is treated as empty, IDs may be null or duplicated, and
empty input produces an empty DataFrame with the same columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
