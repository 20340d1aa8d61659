"""A tall-and-skinny matrix backed by MLlib's ``BlockMatrix``, with two matrix products that avoid task skew.

By default, MLlib sends all blocks that contribute to an output block to the same task, which would put the whole matrix
in a single task. It also uses only the square root of the task count when the product is one block wide.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from tickloom.llm.embeddings import as_matrix
from tickloom.session import store

BLOCK_BYTES = 2**21

_BLOCKS_PER_TASK = 16
_DENSE = 1


def _to_single_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _to_block_matrix(
    blocks: DataFrame,
    block_shape: tuple[int, int],
    grid_shape: tuple[int, int],
    center: np.ndarray | float,
):
    """Build a JVM ``BlockMatrix`` from blocks of row-major ``values`` at ``(i, j)``, subtracting ``center``.

    Bypasses the PySpark wrapper, which converts every value to a Python object and cannot split a multiplication.
    """
    schema = StructType.fromDDL("place STRUCT<i BIGINT, j BIGINT>").add(
        "matrix", MatrixUDT()
    )
    arrow_schema = to_arrow_schema(schema)
    num_cols = block_shape[1]

    def to_matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            values = block["values"].flatten().to_numpy().reshape(-1, num_cols) - center
            # MatrixUDT fields: type, numRows, numCols, colPtrs and rowIndices (sparse only), values, isTransposed.
            fields = [
                [_DENSE],
                [len(values)],
                [num_cols],
                [None],
                [None],
                _to_single_list_array(values.ravel()),
                [True],
            ]
            matrix = pa.record_batch(
                fields, pa.schema(arrow_schema.field("matrix").type)
            )
            yield pa.record_batch(
                [block.select(["i", "j"]).to_struct_array(), matrix.to_struct_array()],
                arrow_schema,
            )

    matrix_blocks = blocks.selectExpr(
        "bigint(i) AS i", "bigint(j) AS j", "values"
    ).mapInArrow(to_matrices, schema)
    return callMLlibFunc(
        "createBlockMatrix",
        matrix_blocks,
        *block_shape,
        *map(math.prod, zip(block_shape, grid_shape)),
    )


def _from_block_matrix(matrix) -> DataFrame:
    """Return the row index ``i`` and column-major ``values`` of each block of a matrix product."""
    blocks = callMLlibFunc("getMatrixBlocks", matrix).toDF("place", "matrix")
    return blocks.select(
        F.col("place._1").alias("i"), F.unwrap_udt("matrix")["values"].alias("values")
    )


@dataclass(frozen=True)
class RowBlocks:
    """A matrix stored as row ``blocks``, each with an index ``i``, row-major ``values`` and passthrough ``columns``.

    Blocks may be partially filled and indices may have gaps. Missing rows act as zeros and add nothing to a product.
    """

    blocks: DataFrame
    count: int
    dimensions: int
    block_rows: int
    height: int

    @classmethod
    def of(
        cls, df: DataFrame, dimensions: int, block_bytes: int = BLOCK_BYTES
    ) -> "RowBlocks":
        """Pack rows with a ``vector`` and a ``columns`` struct into indexed blocks per partition, without a shuffle."""
        block_rows = max(block_bytes // (8 * dimensions), 1)

        def to_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch[pos : pos + block_rows]
                for batch in batches
                for pos in range(0, len(batch), block_rows)
            )
            for index, chunk in enumerate(chunks):
                values = as_matrix(chunk["vector"], dimensions).astype(np.float64)
                arrays = {
                    "sums": values.sum(axis=0),
                    "values": values.ravel(),
                    "columns": chunk["columns"],
                }
                metadata = {
                    "task": [TaskContext.get().partitionId()],
                    "number": [index],
                    "size": [len(chunk)],
                }
                yield pa.record_batch(
                    metadata
                    | {
                        name: _to_single_list_array(items)
                        for name, items in arrays.items()
                    }
                )

        schema = StructType.fromDDL(
            "task LONG, number LONG, size LONG, sums ARRAY<DOUBLE>, values ARRAY<DOUBLE>"
        )
        packed = store(
            df.mapInArrow(
                to_blocks,
                schema.add("columns", ArrayType(df.schema["columns"].dataType)),
            )
        )
        count, num_tasks, max_blocks = (
            packed.selectExpr("sum(size)", "max(task) + 1", "max(number) + 1")
            .fillna(0)
            .first()
        )
        blocks = packed.withColumn("i", F.expr(f"number * {num_tasks} + task"))
        return cls(blocks, count, dimensions, block_rows, num_tasks * max_blocks)

    @property
    def _tasks(self) -> int:
        parallelism = self.blocks.sparkSession.sparkContext.defaultParallelism
        return max(
            min(parallelism, self.height),
            self.count // (self.block_rows * _BLOCKS_PER_TASK),
            1,
        )

    def sums(self) -> np.ndarray:
        """Return the element-wise sum of all vectors."""
        column_sums = (
            self.blocks.selectExpr("posexplode(sums) AS (axis, value)")
            .groupBy("axis")
            .sum("value")
        )
        return np.array([value for _, value in sorted(column_sums.collect())])

    def scatter(self, center: np.ndarray | float) -> np.ndarray:
        """Compute the scatter matrix ``X.T @ X``, where ``X`` is the rows minus ``center``.

        The sum over rows is split across tasks, so each task holds only a few blocks.
        """
        shape = (self.block_rows, self.dimensions)
        matrix = _to_block_matrix(
            self.blocks.withColumn("j", F.lit(0)), shape, (self.height, 1), center
        )
        [product] = _from_block_matrix(
            matrix.transpose().multiply(matrix, self._tasks)
        ).collect()
        return np.reshape(product["values"], (self.dimensions, self.dimensions))

    def times(self, center: np.ndarray, factor: np.ndarray) -> "RowBlocks":
        """Subtract ``center`` from each row and multiply by ``factor``.

        Blocks are assigned round-robin to several block columns, and ``factor`` is replicated into a block-diagonal
        matrix. This leaves the values unchanged but makes the product wide enough for MLlib's grid to use every task.
        """
        grid_cols = math.ceil(math.sqrt(self._tasks))
        num_cols = factor.shape[1]

        def replicate_factor(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for index in (
                index for batch in batches for index in batch["id"].to_pylist()
            ):
                yield pa.record_batch(
                    {
                        "i": [index],
                        "j": [index],
                        "values": _to_single_list_array(factor.ravel()),
                    }
                )

        def to_row_major(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in (
                batch[row : row + 1] for batch in batches for row in range(len(batch))
            ):
                values = block["values"].flatten().to_numpy().reshape(num_cols, -1).T
                arrays = {
                    "sums": _to_single_list_array(values.sum(axis=0)),
                    "values": _to_single_list_array(values.ravel()),
                }
                yield pa.record_batch({"i": block["i"], **arrays})

        staggered = self.blocks.withColumn("j", F.col("i") % grid_cols)
        diagonal = self.blocks.sparkSession.range(grid_cols, numPartitions=self._tasks)
        diagonal = diagonal.mapInArrow(
            replicate_factor, "i LONG, j LONG, values ARRAY<DOUBLE>"
        )
        left = _to_block_matrix(
            staggered,
            (self.block_rows, self.dimensions),
            (self.height, grid_cols),
            center,
        )
        product = _from_block_matrix(
            left.multiply(
                _to_block_matrix(diagonal, factor.shape, (grid_cols, grid_cols), 0.0)
            )
        )
        product_blocks = store(
            product.mapInArrow(
                to_row_major, "i INT, sums ARRAY<DOUBLE>, values ARRAY<DOUBLE>"
            )
        )
        return replace(self, blocks=product_blocks, dimensions=num_cols)

    def beside(self, product: "RowBlocks", output_col: str) -> DataFrame:
        """Join each row's ``columns`` to its vector in a ``product`` of these blocks, aliased as ``output_col``."""
        joined = self.blocks.select("i", "columns").join(
            product.blocks.select("i", "values").hint("merge"), "i"
        )
        vector = f"slice(values, n * {product.dimensions} + 1, {product.dimensions})"
        rows = joined.selectExpr(
            f"inline(transform(columns, (own, n) -> struct(own AS columns, {vector} AS vector)))"
        )
        return rows.select("columns.*", F.col("vector").alias(output_col))
