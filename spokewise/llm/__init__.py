"""Operators that turn web pages and raw documents into training data for language models.

All operators follow the same conventions. Null text is treated as an empty string. Added columns
overwrite any with the same name, and all other columns are preserved. Rows are never merged, so
duplicate input rows produce duplicate results. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
