"""Fleet telemetry on Spark: from JSON event files to a star schema and distance reports."""

import sys

from pyspark import cloudpickle

# Pickle the Python helpers that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
