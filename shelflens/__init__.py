"""Apache Spark analytics for a book-review site: ingestion, catalogue maintenance, text scoring and reporting."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task functions and their helpers by value, so executors only need this package's dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
