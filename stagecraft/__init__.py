"""stagecraft: table preparation on Apache Spark.

Preparation jobs are ordered lists of stages — select, drop, rename, filter,
split, calculate, fill or drop missing values, deduplicate, count, group and
sort — over data read from CSV, JSON or Parquet. Each stage is an ordinary
DataFrame transformation, so Spark plans a whole job at once and runs it at
any scale.
"""

import sys

from pyspark import cloudpickle

# Ship this package's Python functions (the few pandas UDFs) to executors by
# value, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
