"""Tests for the rank, lookup join and first-per-key operators against reference results."""

import itertools
import math
import random
import statistics
from bisect import bisect_left, bisect_right

import pytest

from tests.builders import collect_dicts, make_df
from tickloom.operators.ranks import with_approx_mean_ranks, with_mean_ranks
from tickloom.operators.relational import (
    MAX_BROADCAST_BYTES,
    first_per_key,
    lookup_join,
)

VALUES_SCHEMA = "key STRING, id BIGINT, value DOUBLE"


@pytest.fixture(scope="module")
def samples() -> dict[str, list]:
    rng = random.Random(1)
    return {
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(500)
        ],
        "narrow": [1e12 + rng.randrange(5_000) for _ in range(3_000)] + [1.001e12],
        "tied": [
            rng.choice([0.0, -0.0, 0.0, 1.5, None, rng.gauss(0, 1)])
            for _ in range(2_000)
        ],
        "few": [10.0, 20.0, 20.0, 40.0, None],
        "single": [3.0],
        "unknown": [None, None],
    }


@pytest.fixture(scope="module")
def rows(spark, samples):
    pairs = ((key, value) for key, values in samples.items() for value in values)
    return make_df(
        spark,
        VALUES_SCHEMA,
        ({"key": key, "id": n, "value": value} for n, (key, value) in enumerate(pairs)),
    )


@pytest.fixture(scope="module")
def ascending(samples) -> dict[str, list[float]]:
    return {
        key: sorted(value for value in values if value is not None)
        for key, values in samples.items()
    }


def exact_rank(value, sorted_values, row_count):
    return (
        None
        if value is None
        else (
            bisect_left(sorted_values, value) + 1 + bisect_right(sorted_values, value)
        )
        / 2
        / row_count
    )


def test_mean_ranks_average_ties_and_count_nulls_in_the_denominator(
    rows, samples, ascending
):
    actual = collect_dicts(
        with_mean_ranks(rows, ["key"], {"value": "rank"}, max_join_ties=50), "id"
    )
    expected = [
        exact_rank(value, ascending[key], len(values))
        for key, values in samples.items()
        for value in values
    ]
    assert [row["rank"] for row in actual] == expected
    assert [row["rank"] for row in actual if row["key"] == "few"] == [
        0.2,
        0.5,
        0.5,
        0.8,
        None,
    ]


def test_approximate_ranks_are_within_tolerance_and_monotonic(rows, samples, ascending):
    actual = collect_dicts(
        with_approx_mean_ranks(
            rows.selectExpr("*", "value AS copy"), ["key"], {"copy": "rank"}
        )
    )
    for key, values in samples.items():
        group_rows = [row for row in actual if row["key"] == key]
        assert len(group_rows) == len(values)
        for row in group_rows:
            assert row["rank"] == pytest.approx(
                exact_rank(row["value"], ascending[key], len(values)), abs=0.003
            )
        pairs = sorted(
            {
                (row["value"], row["rank"])
                for row in group_rows
                if row["value"] is not None
            }
        )
        assert all(
            a[0] < b[0] and 0 <= a[1] <= b[1] <= 1 for a, b in itertools.pairwise(pairs)
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_salts_instead_of_broadcasting_a_large_table(spark, rows, how):
    lookup_df = make_df(
        spark,
        "key STRING, label INT",
        [{"key": "narrow", "label": 1}, {"key": "few", "label": 2}],
    )
    salted_df = lookup_join(
        rows, lookup_df, ["key"], how, row_bytes=MAX_BROADCAST_BYTES
    )
    assert "Broadcast" not in salted_df._jdf.queryExecution().executedPlan().toString()
    assert (
        collect_dicts(salted_df, "id")
        == collect_dicts(lookup_join(rows, lookup_df, ["key"], how), "id")
        == collect_dicts(rows.join(lookup_df, "key", how), "id")
    )


def test_first_per_key_keeps_the_entire_row_including_nulls(rows):
    actual = collect_dicts(
        first_per_key(rows.filter("key = 'few'"), ["key"], ["-id"], count_as="copies")
    )
    assert [(row["value"], row["copies"]) for row in actual] == [(None, 5)]
