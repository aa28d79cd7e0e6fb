"""Broadcast a model of bounded size so that it is sent to each executor only once."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model together with its code. Each worker caches its copy across tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


class _PickledByValue:
    """Wrapper that serialises a model with cloudpickle.

    Broadcasts use standard pickle, which would require the executors to import the model's class.
    """

    def __init__(self, model: object) -> None:
        self.model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.model),)
