"""Preparation of text corpora for language-model training.

Every module holds one operator over DataFrames; ``queries`` applies them to
the tables of a corpus folder.  Functions that run in Python workers are
shipped with each task by value, so executors need not have this package
installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
