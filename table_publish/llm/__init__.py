"""Operators that prepare a text corpus for training a language model.

They take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless documented
otherwise, all operators follow these conventions:

- Null text is treated as an empty string, and long texts are never truncated.
- Reports have one row per input row, even with duplicate rows or a null or non-unique `doc_id`.
- Filters preserve the input columns, regardless of their names. Reports ignore extra columns.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
