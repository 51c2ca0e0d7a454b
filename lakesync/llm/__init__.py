"""Operators that turn crawled documents into training data for language models.

Each module holds one operator and the job that applies it to a folder of
named Parquet tables.  Functions of this package that run inside Spark tasks
travel with the job, so executors need no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
