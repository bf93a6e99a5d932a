"""Spark jobs that sync a trial-management system (CTMS) to a data-capture system (CDMS)."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle executor-side helpers by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
