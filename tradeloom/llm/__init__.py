"""Operators that prepare a text corpus for training language models.

Documents have ``doc_id`` and ``text`` columns. Each operator selects only the columns it needs, so
extra columns never collide with its output. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
