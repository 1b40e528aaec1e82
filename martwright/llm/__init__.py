"""Operators that turn a document table into training data for language models.

A document table has an integer `doc_id` and a `text`. Other columns are passed through or ignored, regardless of
name. A column added by an operator replaces any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
