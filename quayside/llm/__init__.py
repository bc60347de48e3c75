"""Text-corpus preparation on Spark: scoring, de-duplication, mixing, packing and storage.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and whatever
else it is told to use) and returns a DataFrame or a column.  ``jobs`` binds the
operators to named tables with production settings.

Functions that run in Python workers are pickled by value, so executors need
not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
