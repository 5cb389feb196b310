"""Preparation of language-model training data: filters, deduplication, packing.

The functions that Spark's Python workers run are shipped with each job, so
executors need neither this package installed nor it on their path.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
