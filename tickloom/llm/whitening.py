"""PCA whitening: project embeddings onto their principal components and scale each component to unit variance.

Centred rows are indexed into the blocks of an MLlib ``BlockMatrix``. Its transpose times itself is the scatter matrix,
which is small enough for the driver to decompose. A second block product, by the whitening matrix, projects the rows.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.row_blocks import BLOCK_BYTES, RowBlocks

# A component below this fraction of the largest variance is rounding noise and cannot be scaled to unit variance.
_MIN_VARIANCE = 1e-11


@dataclass(frozen=True)
class WhiteningModel:
    """A PCA whitening model fitted to ``count`` distinct vectors with per-dimension ``sums``.

    ``matrix`` has one column per component: its unit eigenvector divided by the square root of its eigenvalue, signed
    so that its largest-magnitude entry is positive. ``explained`` is each component's explained variance ratio.
    ``identity_error`` is the maximum absolute difference between the identity matrix and the covariance of the
    training vectors, measured after projecting them.
    """

    count: int
    sums: np.ndarray
    matrix: np.ndarray
    explained: np.ndarray
    identity_error: float

    def padded(self) -> str:
        """Return a SQL expression that truncates or zero-pads ``vector`` to the model's input dimension."""
        size = len(self.sums)
        return f"IF(size(vector) = {size}, vector, slice(concat(vector, array_repeat(0, {size})), 1, {size}))"

    def apply(
        self,
        df: DataFrame,
        output_col: str = "whitened",
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Replace ``vector`` with the whitened array column ``output_col`` in every row, including duplicates."""
        if not self.explained.size or df.isEmpty():
            return df.drop("vector", output_col).withColumn(
                output_col, F.array().cast("array<double>")
            )
        passthrough = F.struct(
            df.drop("vector", output_col)["*"], F.lit(0).alias("vector")
        )
        padded_df = df.select(
            F.expr(self.padded()).alias("vector"), passthrough.alias("columns")
        )
        blocks = RowBlocks.of(padded_df, len(self.sums), block_bytes)
        return blocks.beside(
            blocks.times(self.sums / self.count, self.matrix), output_col
        ).drop("vector")


def fit_whitening(
    df: DataFrame, num_components: int | None = None, block_bytes: int = BLOCK_BYTES
) -> WhiteningModel:
    """Fit the top ``num_components`` (all by default) to a ``vector`` column such as ``valid_vectors`` returns.

    Vectors are deduplicated so that copies cannot bias the fit, and the covariance is normalized by the distinct count.
    Shorter vectors, including empty ones, are zero-padded, and other columns are ignored. Components are ordered by
    descending variance, with an arbitrary rotation among ties. Zero-variance components are dropped, so fewer than two
    distinct vectors yield no components. ``block_bytes`` bounds per-task memory.
    """
    min_size, dimensions = df.selectExpr(
        "min(size(vector))", "max(size(vector))"
    ).first()
    if not dimensions:
        return WhiteningModel(
            int(dimensions == 0), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0
        )
    padded = (
        f"concat(vector, array_repeat(0, {dimensions} - size(vector)))"
        if min_size < dimensions
        else "vector"
    )
    vectors = df.selectExpr(f"{padded} AS vector").distinct()
    blocks = RowBlocks.of(
        vectors.selectExpr("vector", "struct(0 AS none) AS columns"),
        dimensions,
        block_bytes,
    )
    count, sums = blocks.count, blocks.sums()

    covariance = blocks.scatter(sums / count) / count
    variances, axes = (
        values[..., ::-1][..., :num_components] for values in np.linalg.eigh(covariance)
    )
    has_variance = variances > _MIN_VARIANCE * variances.max(initial=0)
    variances = variances[has_variance]
    axes = axes[:, has_variance]
    matrix = (
        axes
        * np.sign(axes[np.abs(axes).argmax(axis=0), range(len(variances))])
        / np.sqrt(variances)
    )
    if not has_variance.any():
        return WhiteningModel(count, sums, matrix, variances, 0.0)

    whitened = blocks.times(sums / count, matrix)
    error = np.abs(
        whitened.scatter(whitened.sums() / count) / count - np.eye(len(variances))
    ).max()
    return WhiteningModel(
        count, sums, matrix, variances / np.trace(covariance), float(error)
    )
