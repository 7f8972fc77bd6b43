"""Text preprocessing operators for LLM training. See this package's README.md for the full list.

A corpus is a DataFrame with at least the columns ``doc_id`` and ``text``. Operators that add
columns preserve the input columns, overwriting any with the same name as an added column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
