"""A live map of geotagged posts on Apache Spark, with location, topic and sentiment analytics."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Python worker helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
