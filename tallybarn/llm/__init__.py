"""Operators that prepare training data for language models.

Unless documented otherwise, operators read the columns ``doc_id`` (an integer) and ``text``, and other columns
never cause name collisions. Intermediate results are checkpointed to ``spark.checkpoint.dir``, so losing an
executor only requires rerunning its active tasks. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with the tasks, so executors need numpy and pyarrow but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
