"""Operators for preparing text corpora, and the jobs that apply them to stored tables.

Functions of this package that run inside tasks travel with the job, so the
executors need its third-party libraries but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
