"""Broadcast a model to the workers once instead of serialising it with every task."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object with its code, so it need not be installed on executors.

    Each worker reuses its copy across tasks, including any state the object has cached.
    """
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(model)))


class _PickledPayload:
    def __init__(self, pickled: bytes):
        self._pickled = pickled

    def __reduce__(self):
        return pickle.loads, (self._pickled,)
