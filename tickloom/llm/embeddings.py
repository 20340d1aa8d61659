"""Helpers for embedding tables with an integer ``vec_id``, an array ``embedding`` and an optional ``label``."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

QUANTIZATION_SCALE = 256

# arrays_overlap returns null rather than false if the vector is null or contains a null, so those are rejected too.
_IS_FINITE = "arrays_overlap(vector, array(double('nan'), double('inf'), double('-inf'))) IS FALSE"


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``embeddings`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def valid_vectors(
    embeddings: DataFrame, scale: int | None = None, **extra_cols: Column
) -> DataFrame:
    """Select ``vec_id``, ``vector`` and any ``extra_cols`` from rows with a non-null, all-finite embedding.

    The vector contains doubles. If ``scale`` is given, it is quantized to the integers ``floor(scale * component)``.
    """
    columns = {
        "vec_id": embeddings["vec_id"].cast("long"),
        "vector": embeddings["embedding"].cast("array<double>"),
    }
    rows = embeddings.select(
        *(column.alias(name) for name, column in (columns | extra_cols).items())
    ).filter(_IS_FINITE)
    return (
        rows
        if scale is None
        else rows.withColumn(
            "vector", F.expr(f"transform(vector, x -> floor({scale} * x))")
        )
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a matrix with one row each, zero-padded to ``dimensions`` columns."""
    values = pc.list_flatten(vectors).to_numpy()
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dimensions), values.dtype)
    matrix[np.arange(dimensions) < sizes[:, None]] = values
    return matrix
