"""Small embedding tables for tests. All vectors built here are synthetic."""

import math
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "vector",
    "cell",
    "rank",
    "is_anchor",
    "windows",
    "columns",
    "values",
    "i",
    "whitened",
    "a.b",
)

INVALID_VECTORS = (None, [0.5, None], [math.nan, 0.5], [math.inf], [0.5, -math.inf])


def make_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (vec_id, embedding, label) tuples, with ``CONFLICTING_COLUMNS`` added."""
    df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        (dict(zip(("vec_id", "embedding", "label"), row)) for row in rows),
    )
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def quantize(vectors: list[list[float]]) -> np.ndarray:
    """Quantize valid vectors as the operators do: zero-pad, cast to float32, scale and floor."""
    dim = max(map(len, vectors))
    padded = np.array(
        [[*vector, *[0] * (dim - len(vector))] for vector in vectors], np.float32
    )
    return np.floor(256 * padded.astype(np.float64)).astype(np.int64)


def is_valid_vector(vector: list | None) -> bool:
    return vector is not None and all(
        value is not None and math.isfinite(value) for value in vector
    )
