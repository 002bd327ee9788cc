"""Operators that turn a table of documents into training data for language models.

A document is a row with ``doc_id`` and ``text``. All operators treat null text as empty, split words on ASCII
whitespace and identify rows by content, so a null or duplicate ``doc_id`` never merges two documents. Reports
contain only their own columns and filters return the input columns unchanged, so extra input columns cannot
cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
