"""Operators that turn a raw text corpus into training data for language models.

Each takes a DataFrame of documents with ``doc_id`` (bigint) and ``text`` columns. Unless documented otherwise:

- Null texts are treated as empty, and texts are never truncated.
- Reports have one row per input row, even for null or duplicate ids. Empty input produces empty output.
- Additional columns may have any name. Reports ignore them, and filters pass them through unchanged.
- Words are delimited by ASCII whitespace.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with each task and executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
