"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames and a thin job function of
``(spark, base_dir)`` that applies it to a whole table of the corpus.
"""

import sys

from pyspark import cloudpickle

# what tasks run travels with them, so workers need not have this package installed
cloudpickle.register_pickle_by_value(sys.modules[__name__])
