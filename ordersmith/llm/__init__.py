"""Operators that prepare text and vector corpora for language-model training.

Each module holds one operator with a general DataFrame interface, and one job
``name(spark, data_dir)`` that applies it to a whole landed table.  Nothing
else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
