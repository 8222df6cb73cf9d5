"""Operators that prepare text corpora for training language models.

Spark ships the functions of this package to its executors together with the tasks
that call them, so executors need no installed copy.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
