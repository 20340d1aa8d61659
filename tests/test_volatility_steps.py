"""Check that the realized volatility steps avoid expensive Spark operators without changing the results."""

import pytest
from pyspark.sql import DataFrame

from tests.test_task_sizes import make_ticks
from tickloom.features import volatility
from tickloom.operators import rolling
from tickloom.operators.blocks import Blocks
from tickloom.operators.running import last_non_null, running
from tickloom.operators.timeline import Timeline


def explain_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("include_current", [True, False])
def test_many_trailing_sums_avoid_window_operator_and_match_its_results(
    spark, capsys, monkeypatch, include_current
):
    timeline = Timeline(("key",), chunk_size=100, has_bursts=False)
    widths = {"a": 0, "b": 7, "c": 60}
    df = spark.range(600).selectExpr(
        "id % 2 AS key",
        "bigint(pmod(hash(id), 500) - 100) AS timestamp",
        "id AS seq",
        "CASE id WHEN 77 THEN double('inf') WHEN 40 THEN 1e15D ELSE nullif(id % 7 - 3, 2) / 10 END AS flow",
        "int(nullif(id % 3, 0)) AS hits",
    )

    def compute_sums() -> DataFrame:
        overlap_df = rolling.with_overlap(df, timeline, 60)
        columns = ["flow", "hits"]
        return rolling.with_trailing_sums(
            overlap_df,
            Blocks(timeline),
            columns,
            widths,
            include_current=include_current,
        )

    actual = compute_sums()
    assert "Window" not in explain_plan(actual, capsys)
    monkeypatch.setattr(rolling, "_FEW_FRAMES", len(widths))
    assert (
        "Window" in explain_plan(expected := compute_sums(), capsys)
        and actual.dtypes == expected.dtypes
    )
    assert sorted(map(repr, actual.collect())) == sorted(map(repr, expected.collect()))


def test_last_non_null_without_tiebreaker_avoids_sort_aggregate(spark, capsys):
    bars = spark.range(-5, 6).selectExpr(
        "id % 1 AS key", "id * 40 AS bar_end", "nullif(id, 2) / 1 AS price"
    )
    timeline = Timeline(("key",), "bar_end", None, 100, has_bursts=False)
    actual = running(
        bars, timeline, include_current=False, previous=last_non_null("price")
    )
    assert [row["previous"] for row in actual.orderBy("bar_end").collect()] == [
        None,
        -5,
        -4,
        -3,
        -2,
        -1,
        0,
        1,
        1,
        3,
        4,
    ]
    assert "SortAggregate" not in explain_plan(actual, capsys)


def test_volatility_feed_materializes_bars_but_not_sums(spark, capsys):
    assert "FlatMapGroupsInArrow" in explain_plan(
        volatility.volatility_feed(make_ticks(spark, 300)).rows, capsys
    )
