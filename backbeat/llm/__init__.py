"""Operators that prepare a text corpus for training language models.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Those that return
the documents preserve all other columns, and an output column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
