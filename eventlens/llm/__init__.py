"""Preparation of text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames;
``jobs`` applies them to a folder of tables.  Functions that run inside
Python workers are pickled by value, so executors do not need this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
