"""Operators for preparing text and embedding corpora for model training."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need only
# pyspark, numpy and pyarrow besides the library that an operator names.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
