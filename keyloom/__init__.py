"""Attribute index and entity profiles for subscriber data, built and maintained on Spark.

`keyloom.jobs` lists every job. `functions` contains column expressions, `operators` contains DataFrame
transformations, and `sources` handles reading and publishing. `plans` and `streaming` compose them into jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
