"""Tests that the packed as-of join for dense feeds matches the sort-based join."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import asof
from tickloom.operators.asof import Feed, asof_join
from tickloom.operators.timeline import Timeline

BY_KEY = Timeline(("key",), chunk_size=100)


def make_ticks(spark: SparkSession, row_count: int, salt: int) -> DataFrame:
    """Generate unordered ticks with tied and negative timestamps, long gaps, a null key and null or extreme values."""
    return spark.range(0, row_count, 1, 3).selectExpr(
        f"nullif(string(pmod(hash(id, {salt}), 3)), '0') AS key",
        f"bigint(pmod(hash(id, {salt}, 1), 250) + 1000 * pmod(hash(id, 2), {salt}) - 120) AS timestamp",
        "IF(id = 5, NULL, id - 50) AS seq",
        "CASE id % 7 WHEN 0 THEN NULL WHEN 1 THEN double('NaN') WHEN 2 THEN -0D ELSE id / 3 END AS value",
        "IF(id % 5 = 0, NULL, 9223372036854775807 - id) AS amount",
    )


def run_asof_join(
    left_df: DataFrame, updates_df: DataFrame, *, dense: bool
) -> DataFrame:
    feeds = [
        Feed("whole", updates_df, ["seq", "value", "amount"]),
        Feed("filled", updates_df, "value"),
        Feed("fresh", updates_df, ["seq"], tolerance_ms=5),
        Feed(
            "part",
            updates_df.selectExpr("*", "seq % 3 AS part"),
            "amount",
            split_by="part",
            variants=(0, 1),
        ),
        Feed("never", updates_df.filter("seq < -100"), ["value"]),
    ]
    return asof_join(left_df, feeds, BY_KEY, numbered=True, dense=dense)


def check_join_and_detect_packing(
    left_df: DataFrame, updates_df: DataFrame, capsys
) -> bool:
    actual_df, expected_df = (
        run_asof_join(left_df, updates_df, dense=dense) for dense in (True, False)
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )
    actual_df.explain()
    return "Window" not in capsys.readouterr().out


@pytest.mark.parametrize(("left", "updates"), [(600, 900), (40, 0), (0, 40)])
def test_packed_join_matches_sorted_join_without_a_window(spark, capsys, left, updates):
    assert check_join_and_detect_packing(
        make_ticks(spark, left, 4), make_ticks(spark, updates, 2), capsys
    )


def test_oversized_chunk_falls_back_to_sorted_join(spark, capsys, monkeypatch):
    monkeypatch.setattr(asof, "MAX_PACKED_CHUNK_ROWS", 10)
    assert not check_join_and_detect_packing(
        make_ticks(spark, 200, 4), make_ticks(spark, 200, 2), capsys
    )


def test_string_columns_fall_back_to_sorted_join(spark, capsys):
    assert not check_join_and_detect_packing(
        make_ticks(spark, 50, 4).selectExpr("*", "'a' AS note"),
        make_ticks(spark, 50, 2),
        capsys,
    )


def test_dense_inputs_are_read_once(spark):
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_df = (
        make_ticks(spark, 300, 2)
        .rdd.map(lambda row: rows_read.add(1) or row)
        .toDF(make_ticks(spark, 0, 2).schema)
    )
    assert (
        asof_join(
            make_ticks(spark, 50, 4),
            [Feed("match", instrumented_df, "value")],
            BY_KEY,
            dense=True,
        ).count()
        == 50
    )
    assert rows_read.value == 300


def test_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr("tickloom.operators.relational.TASK_ROWS", 100)
    joined_df = asof_join(
        make_ticks(spark, 2_000, 40),
        [Feed("match", make_ticks(spark, 400, 2), "value")],
        BY_KEY,
        dense=True,
    )
    partition_sizes = joined_df.rdd.glom().map(len).collect()
    assert sum(partition_sizes) == 2_000 and max(partition_sizes) < 2_000 / 8
