import numpy as np
import pytest

from tests.compare import run_sql
from tests.llm.vectors import (
    INVALID_VECTORS,
    make_embeddings_df,
    is_valid_vector,
    quantize,
)
from tickloom.llm import jobs, strassen
from tickloom.llm.heaps import TopKHeaps
from tickloom.llm.negatives import MiningConfig, mine_hard_negatives
from tickloom.llm.strassen import strassen_product


def reference_triplets(
    rows: list[tuple], anchor_every: int, mining: MiningConfig = MiningConfig()
) -> list[tuple]:
    ids, vectors, labels = zip(
        *(
            row
            for row in rows
            if None not in (row[0], row[2]) and is_valid_vector(row[1])
        )
    )
    matrix, triplets = quantize(vectors), []
    for anchor, anchor_vector, label in zip(ids, matrix, labels):
        if anchor % anchor_every:
            continue
        ranked = sorted(
            zip((matrix @ anchor_vector).tolist(), ids, labels),
            key=lambda row: (-row[0], row[1]),
        )
        for score, positive, _ in [
            row for row in ranked if row[2] == label and row[1] != anchor
        ][: mining.positives]:
            low, high = mining.low_percent * score, mining.high_percent * score
            negatives = [
                row for row in ranked if row[2] != label and low <= 100 * row[0] <= high
            ][: mining.negatives]
            triplets += [
                (anchor, positive, rank, row[1], score, row[0])
                for rank, row in enumerate(negatives, 1)
            ]
    return sorted(triplets)


def mine_triplets(
    spark, rows: list[tuple], anchor_every: int, **options
) -> list[tuple]:
    triplets = mine_hard_negatives(
        make_embeddings_df(spark, rows),
        lambda vec_id: vec_id % anchor_every == 0,
        **options,
    )
    return sorted(map(tuple, triplets.collect()))


@pytest.mark.parametrize(
    "shape",
    [(1, 1, 1), (0, 5, 3), (4, 0, 4), (16, 16, 16), (33, 17, 21), (70, 64, 129)],
)
def test_strassen_is_exact_for_any_shape_and_beyond_double_precision(shape):
    rng = np.random.default_rng(1)
    left, right = (
        rng.integers(-(2**28), 2**28, size) for size in (shape[:2], shape[1:])
    )
    assert (
        strassen_product(left, right, leaf_size=2).tolist()
        == (left.astype(object) @ right.astype(object)).tolist()
    )


def test_strassen_uses_seven_products_per_level_and_tolerates_intermediate_overflow(
    monkeypatch,
):
    depths, multiply = [], strassen._multiply
    monkeypatch.setattr(
        strassen, "_multiply", lambda *args: depths.append(args[2]) or multiply(*args)
    )
    large_values = np.full((64, 64), 2**62 + 1)
    assert (
        strassen_product(large_values, np.eye(64, dtype=np.int64)) == large_values
    ).all()
    assert np.bincount(depths).tolist() == [49, 7, 1]


@pytest.mark.parametrize("size", [1, 2, 5, 8])
def test_merged_partition_heaps_match_global_top_k(size):
    rng = np.random.default_rng(size)
    scores = rng.integers(-4, 4, (30, 60))
    allowed = rng.random((30, 60)) < np.linspace(0, 1, 30)[:, None]
    merged = TopKHeaps(30, size)
    for partition in map(np.sort, np.split(rng.permutation(60), 4)):
        heaps = TopKHeaps(30, size)
        heaps.offer_rows(
            np.arange(30), scores[:, partition], allowed[:, partition], partition
        )
        for entry in np.transpose(heaps.entries()):
            merged.offer(*entry[:, None])
    top_k = [
        sorted((-scores[row, n], n) for n in np.flatnonzero(allowed[row]))[:size]
        for row in range(30)
    ]
    assert sorted(zip(*merged.entries())) == sorted(
        (row, -score, n) for row in range(30) for score, n in top_k[row]
    )


@pytest.mark.parametrize(
    ("mining", "block_bytes"),
    [(MiningConfig(), 2**25), (MiningConfig(2, 7, 50, 110), 40_000)],
)
def test_matches_brute_force_at_any_block_size_with_ties_and_label_skew(
    spark, monkeypatch, mining, block_bytes
):
    monkeypatch.setattr("tickloom.llm.negatives._TILE_CANDIDATES", 40)
    rng = np.random.default_rng(2)
    vectors = rng.integers(-1, 3, (450, 33)) / 256
    vectors[::3] = vectors[0]
    rows = list(
        zip(
            range(-50, 400),
            vectors.tolist(),
            rng.choice([0, 0, 0, 1, 2, 3], 450).tolist(),
        )
    )
    expected = reference_triplets(rows, 3, mining)
    assert (
        len(expected) > 1_000
        and mine_triplets(spark, rows, 3, mining=mining, block_bytes=block_bytes)
        == expected
    )


def test_score_bounds_are_inclusive(spark):
    points = {
        0: (1, 0),
        1: (100, 0),
        2: (101, 1),
        3: (100, 1),
        4: (80, 2),
        5: (79, 2),
        6: (-10, 0),
        7: (-9, 1),
    }
    rows = [(vec_id, [value / 256], label) for vec_id, (value, label) in points.items()]
    assert mine_triplets(spark, rows, 100) == [
        (0, 1, 1, 3, 100, 100),
        (0, 1, 2, 4, 100, 80),
    ]


def test_handles_edge_case_rows(spark):
    rng = np.random.default_rng(3)
    rows = [(n, rng.random(n % 5).tolist(), n % 3) for n in range(40)] + [
        (40, [0.5] * 3_000, 9)
    ]
    rows += [(50 + n, vector, 0) for n, vector in enumerate(INVALID_VECTORS)] + [
        (60, [0.5], None),
        (None, [0.5], 1),
    ]
    expected = reference_triplets(rows, 2)
    assert (
        expected
        and mine_triplets(spark, [*rows, *rows[:9], (4, [0.9, 0.9], 7)], 2) == expected
    )
    assert (
        mine_triplets(spark, rows[41:], 2) == mine_triplets(spark, rows[1:2], 2) == []
    )


def test_large_scores_are_exact_and_int64_overflow_raises(spark):
    rows = [(n, [1e7, (9 - n) / 256, *[0.5] * 60], n // 2) for n in range(4)]
    assert mine_triplets(spark, rows, 4) == reference_triplets(rows, 4) != []
    with pytest.raises(ValueError, match="64 bits"):
        mine_triplets(spark, [(0, [1e9], 0), (1, [-1e9], 0)], 2)


def test_job_matches_brute_force(full_spark, data_dir):
    rows = [
        tuple(row.values()) for row in run_sql("FROM embeddings", data_dir).to_pylist()
    ]
    assert (
        sorted(map(tuple, jobs.hard_negatives(full_spark, data_dir).collect()))
        == reference_triplets(rows, 100)
        != []
    )
