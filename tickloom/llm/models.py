"""Helpers for locating vocabulary files and broadcasting fixed-size models to executors."""

import os
import pickle
from functools import cached_property
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Model = TypeVar("Model")


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"pass the path of {filename}, or set TOKENIZER_DIR to its folder"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


class BroadcastModel(Generic[Model]):
    """A broadcast model whose size is independent of the data. Like task code, its class is shipped by cloudpickle."""

    def __init__(self, spark: SparkSession, model: Model):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(model))

    @cached_property
    def value(self) -> Model:
        """The model, deserialised once per task."""
        return pickle.loads(self._pickled.value)
