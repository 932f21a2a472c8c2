"""Operators and jobs that prepare text corpora for training language models.

Each module holds one operator with a general interface and one job of
``(spark, folder)`` that applies it to the whole raw table. Python functions that
run inside Spark tasks travel with the task, so workers need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
