"""Maintain one row per match from a bookmaker's bets, odds and results feeds, using Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few Python functions that run inside tasks are shipped with the job
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
