"""Broadcast a model or an index to the executors once, instead of sending it with every task."""

import zlib
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def broadcast_object[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast an object of bounded size and return a function that retrieves it in a task.

    Each Python worker deserializes the object once and reuses it, along with any state it caches,
    in later tasks. Unlike a plain broadcast, this also serializes the object's class definitions.
    """
    broadcast = spark.sparkContext.broadcast(
        {"packed": zlib.compress(cloudpickle.dumps(value), 1)}
    )

    def get_value() -> T:
        cache = broadcast.value
        if "unpacked" not in cache:
            cache["unpacked"] = cloudpickle.loads(zlib.decompress(cache.pop("packed")))
        return cache["unpacked"]

    return get_value
