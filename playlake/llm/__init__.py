"""Operations of a large-scale text-corpus pipeline.

Nothing else in the library imports this package.  The functions that run in
Spark tasks are sent to the workers by value, so executors need no install.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
