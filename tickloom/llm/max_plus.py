"""Find the maximum-weight path through a long chain of transfer matrices by a parallel max-plus semiring scan."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.session import store

MATRIX_TYPE = "ARRAY<ARRAY<DOUBLE>>"


def product(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the max-plus matrix product of ``first`` and ``second``. This product is associative."""
    return (first[:, :, None] + second[None, :, :]).max(axis=1)


def find_best_states(
    matrices: list[np.ndarray], entry_state: int, exit_state: int
) -> list[int]:
    """Return the states on the maximum-weight (Viterbi) path from ``entry_state`` to ``exit_state``, inclusive."""
    weights = matrices[0][entry_state]
    backpointers = []
    for matrix in matrices[1:]:
        candidate_weights = weights[:, None] + matrix
        backpointers.append(candidate_weights.argmax(axis=0))
        weights = candidate_weights.max(axis=0)
    states = [exit_state]
    for predecessors in reversed(backpointers):
        states.append(int(predecessors[states[-1]]))
    return [entry_state, *reversed(states)]


def scan(matrices: DataFrame, fan_in: int = 512) -> DataFrame:
    """Return the best path's ``entry`` and ``exit`` states for each ``matrix``, indexed by ``step`` within its ``key``.

    The input should be materialised. A chain's first matrix has one row and its last has one column. Blocks of
    ``fan_in`` matrices are multiplied recursively until each chain fits in one block. The states chosen at that level
    are propagated back down, and each block resolves its interior states.
    """

    @F.arrow_udf(MATRIX_TYPE)
    def multiply_matrices(blocks: pa.Array) -> pa.Array:
        products = [
            reduce(product, map(np.array, block.as_py())).tolist() for block in blocks
        ]
        return pa.array(products, pa.list_(pa.list_(pa.float64())))

    @F.arrow_udf("ARRAY<INT>")
    def resolve_states(
        blocks: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        endpoint_pairs = zip(entry_states.to_pylist(), exit_states.to_pylist())
        states = [
            find_best_states([*map(np.array, block.as_py())], *endpoints)
            for block, endpoints in zip(blocks, endpoint_pairs)
        ]
        return pa.array(states, pa.list_(pa.int32()))

    blocks_df = matrices.groupBy("key", F.expr(f"step DIV {fan_in} AS run")).agg(
        F.expr("sort_array(collect_list(struct(step, matrix))).matrix AS matrices")
    )
    if matrices.filter(F.col("step") >= fan_in).isEmpty():
        with_endpoints_df = blocks_df.selectExpr("*", "0 AS entry", "0 AS exit")
    else:
        products_df = store(
            blocks_df.select(
                "key",
                F.col("run").alias("step"),
                multiply_matrices("matrices").alias("matrix"),
            )
        )
        with_endpoints_df = blocks_df.join(
            scan(products_df, fan_in).withColumnRenamed("step", "run").hint("merge"),
            ["key", "run"],
        )
    states_df = with_endpoints_df.select(
        "key", "run", resolve_states("matrices", "entry", "exit").alias("states")
    )
    steps_df = states_df.selectExpr("*", "explode(sequence(0, size(states) - 2)) AS i")
    return steps_df.selectExpr(
        "key",
        f"run * {fan_in} + i AS step",
        "states[i] AS entry",
        "states[i + 1] AS exit",
    )
