"""Link extraction from web-crawl archives, and analysis of the resulting link store, on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few Python helpers that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
