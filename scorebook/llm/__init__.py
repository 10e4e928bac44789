"""Prepare a text corpus for language-model training: filtering, deduplication, scoring, packing and sharding.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Operators that add columns overwrite
input columns with the same names, as ``withColumn`` does, and are unaffected by any other columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
