"""Text preprocessing for language model training: filtering, deduplication, mixing and packing.

A *documents* table has an integer ``doc_id`` and a ``text`` column. Operators pass other columns
through unchanged, but overwrite any column with the same name as one of their output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
