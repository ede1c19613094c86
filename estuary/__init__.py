"""estuary: batch ingestion and table upkeep on Apache Spark.

The package reads delimited exports, Parquet and Spark event logs, loads them into
catalog tables, evolves and backfills those tables, and answers the counting,
validation and reporting queries a data team runs over them. Everything is
expressed with the DataFrame / SQL API so Catalyst plans the work; Python runs
inside tasks only where no built-in expression exists.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions of this package that run inside tasks (pandas UDFs, grouped maps)
# travel with the task by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
