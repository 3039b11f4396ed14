"""Operators that turn raw text into training data. Nothing else in the library depends on them.

Unless documented otherwise, null text is treated as empty, IDs may be null or duplicated, each input
row is a separate document, extra columns are ignored or passed through unchanged, and empty input
produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
