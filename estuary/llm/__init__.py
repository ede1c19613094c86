"""Operators for preparing text corpora: sanitising, de-duplicating, mixing and tokenising documents.

Every operator takes a DataFrame and returns a DataFrame. Those that need
several passes keep intermediate tables in the folder that
`spark.checkpoint.dir` names, so a lost executor costs only its own tasks.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python inside tasks travel with the tasks, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
