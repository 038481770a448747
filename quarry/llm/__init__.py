"""Operators that prepare a text corpus for training language models.

Tasks receive the operators' code by value, so executors need the third-party
libraries but no copy of this package.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
