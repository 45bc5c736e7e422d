"""Review analytics and car recommendations for a dealer's CRM exports, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
