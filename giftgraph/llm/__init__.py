"""Operators that turn a raw text corpus into training data.

Each takes a DataFrame with an integer ``doc_id`` and a ``text`` column, and follows these conventions:

- Texts are never truncated, and null text is treated as an empty string.
- Each input row produces one output row, even if its id is duplicated or null. Empty input gives empty output.
- Added columns overwrite input columns of the same name; other columns pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
