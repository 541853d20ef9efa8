"""Tax ledgers, positions and implied margin loans from exchange exports, on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few Python functions that run in tasks are serialized with the job and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
