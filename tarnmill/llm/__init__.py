"""Operators that prepare text corpora for training language models.

They take a DataFrame of documents, with an integer `doc_id` and a `text`, and process each text
without truncation. Nothing else in Tarnmill depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need dependencies like NumPy and PyArrow but not Tarnmill.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
