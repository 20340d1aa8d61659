import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import collect_dicts
from tests.compare import run_sql
from tests.llm.texts import canonicalize_rows
from tests.llm.vectors import (
    INVALID_VECTORS,
    make_embeddings_df,
    is_valid_vector,
    quantize,
)
from tickloom.llm import jobs
from tickloom.llm.embeddings import valid_vectors
from tickloom.llm.row_blocks import RowBlocks
from tickloom.llm.whitening import fit_whitening


def assert_matches_svd_whitening(actual: list[dict], rows: list[tuple]) -> None:
    """Assert that the output matches whitening computed from an SVD of the centered, deduplicated vectors."""
    ids, vectors = zip(*(row[:2] for row in rows if is_valid_vector(row[1])))
    matrix = quantize(vectors)
    distinct = np.unique(matrix, axis=0)
    _, singular_values, axes = np.linalg.svd(
        distinct - distinct.mean(axis=0), full_matrices=False
    )
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:4]])
    whitened = (
        (matrix - distinct.mean(axis=0))
        @ axes.T
        / singular_values[:4]
        * np.sqrt(len(distinct))
    )
    deviations = (
        ((len(distinct) * matrix - distinct.sum(axis=0)) ** 2).sum(axis=1).tolist()
    )
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    expected = [
        (
            (vec_id, axis + 1, len(distinct), deviation),
            (values[axis], variance_ratios[axis], 0),
        )
        for vec_id, deviation, values in zip(ids, deviations, whitened)
        for axis in range(4)
    ]
    actual = [(tuple(row.values())[:4], tuple(row.values())[4:]) for row in actual]
    assert canonicalize_rows(key for key, _ in actual) == canonicalize_rows(
        key for key, _ in expected
    )
    expected_by_key = dict(expected)
    np.testing.assert_allclose(
        [values for _, values in actual],
        [expected_by_key[key] for key, _ in actual],
        atol=1e-8,
    )


def run_job(spark, input_dir, rows: list[tuple]) -> list[dict]:
    make_embeddings_df(spark, rows).write.parquet(str(input_dir / "embeddings.parquet"))
    return collect_dicts(jobs.whitened_embeddings(spark, str(input_dir)))


def test_job_matches_numpy_svd(full_spark, data_dir):
    rows = [
        tuple(row.values()) for row in run_sql("FROM embeddings", data_dir).to_pylist()
    ]
    assert_matches_svd_whitening(
        collect_dicts(jobs.whitened_embeddings(full_spark, data_dir)), rows
    )


def test_handles_edge_case_rows_and_duplicates_with_large_mean(spark, tmp_path):
    vectors = (
        np.random.default_rng(1).normal(size=(80, 6)) * [5, 4, 3, 2, 1, 1]
        + [9_000, 0, 0, 0, 0, 0]
    ).tolist()
    rows = [(n, vector, None) for n, vector in enumerate(vectors)] + [
        (100 + n, vectors[0], 1) for n in range(60)
    ]
    rows += [
        rows[1],
        (None, vectors[2], 1),
        (2, [9_000, 2], 1),
        (200, [9_000, 2, 0, 0], 1),
        (201, [], 1),
    ]
    rows += [(300, vector, 1) for vector in INVALID_VECTORS]
    assert_matches_svd_whitening(run_job(spark, tmp_path, rows), rows)


@pytest.mark.parametrize(
    "vectors",
    [INVALID_VECTORS, [[], []], [[0.5, 1.0]] * 3],
    ids=["unsound", "empty", "all alike"],
)
def test_zero_variance_returns_no_components(spark, tmp_path, vectors):
    assert (
        run_job(spark, tmp_path, [(n, vector, 0) for n, vector in enumerate(vectors)])
        == []
    )


def test_collinear_vectors_have_one_component(spark, tmp_path):
    actual = run_job(
        spark, tmp_path, [(0, [1.0, 2.0, 0.0], 0), (1, [2.0, 4.0, 0.0], 0)]
    )
    assert {row["vec_id"]: row["whitened"] for row in actual} == pytest.approx(
        {0: -1, 1: 1}
    )
    assert [(row["component"], round(row["explained"], 9)) for row in actual] == [
        (1, 1.0)
    ] * 2


def test_fit_handles_equal_variances_and_is_reusable_across_inputs_and_block_sizes(
    spark,
):
    hypercube_rows = [
        (n, [float(n >> bit & 1) for bit in range(6)], 0) for n in range(64)
    ]
    df = valid_vectors(
        make_embeddings_df(spark, hypercube_rows),
        **{"values": F.lit("kept"), "a.b": F.lit(1)},
    )
    model = fit_whitening(df, block_bytes=200)
    whitened = np.array(
        [
            row["whitened"]
            for row in collect_dicts(model.apply(df, block_bytes=100), "vec_id")
        ]
    )
    assert (
        np.cov(whitened.T, bias=True) == pytest.approx(np.eye(6))
        and model.identity_error < 1e-12
    )
    [single_row] = collect_dicts(model.apply(df.filter("vec_id = 9")))
    assert single_row == {
        "vec_id": 9,
        "values": "kept",
        "a.b": 1,
        "whitened": pytest.approx(whitened[9].tolist()),
    }


def test_matrix_product_task_count_scales_with_size(spark):
    df = spark.range(1_600).selectExpr(
        "array(double(id), 1D) AS vector", "struct(id) AS columns"
    )
    blocks = RowBlocks.of(df, 2, block_bytes=64)
    product = blocks.times(np.zeros(2), np.array([[2.0], [1.0]]))
    blocks_per_task = product.blocks.groupBy("_metadata.file_name").count().collect()
    assert (
        len(blocks_per_task) == 25
        and max(row["count"] for row in blocks_per_task) == 16
    )
    assert (
        blocks.beside(product, "odd").filter("odd = array(2D * id + 1)").count()
        == 1_600
    )
