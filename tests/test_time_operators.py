"""Compare chunked operators with brute-force results, using tiny chunks so nearly every row depends on another chunk."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    TICKS_SCHEMA,
    group_by_series,
    collect_dicts,
    make_df,
    random_ticks,
)
from tickloom.operators.asof import Feed, asof_join
from tickloom.operators.blocks import BLOCK_COLUMN, Blocks
from tickloom.operators.rolling import (
    with_rolling_columns,
    with_trailing_sums,
    with_window_extremes,
    with_window_moments,
    with_overlap,
)
from tickloom.operators.running import (
    first_non_null,
    highest,
    last_non_null,
    number_rows,
    running,
    total,
)
from tickloom.operators.spans import Extreme, with_anchor_extremes
from tickloom.operators.timeline import Timeline

TINY_CHUNKS = Timeline(("key",), chunk_size=10)
ONE_CHUNK = Timeline(("key",), chunk_size=10**9)
BURSTY_TIMELINE = Timeline(
    ("key",), chunk_size=200, max_chunk_rows=300, has_bursts=True
)


def iter_rows_with_context(rows):
    """Yield (preceding rows, row, following rows) for each row within its series."""
    for series in group_by_series(rows).values():
        for index, row in enumerate(series):
            yield series[:index], row, series[index + 1 :]


def reference_greedy_selection(rows, get_resume_time):
    selected = []
    for series in group_by_series(rows).values():
        resume_time = float("-inf")
        for row in series:
            if resume_time is not None and row["timestamp"] >= resume_time:
                selected.append(row)
                resume_time = get_resume_time(row)
    return selected


@pytest.mark.parametrize(
    ("timeline", "include_current"),
    [
        (TINY_CHUNKS, True),
        (TINY_CHUNKS, False),
        (ONE_CHUNK, True),
        (BURSTY_TIMELINE, False),
    ],
)
def test_running_aggregates_cover_full_history(spark, timeline, include_current):
    ticks = random_ticks(1, nulls=0.3)
    accumulators = {
        "sum": total("value"),
        "max": highest("value"),
        "new": last_non_null("value"),
        "old": first_non_null("value"),
    }
    actual = collect_dicts(
        running(
            make_df(spark, TICKS_SCHEMA, ticks),
            timeline,
            include_current=include_current,
            **accumulators,
        )
    )
    assert len(actual) == len(ticks)
    for before, row, _ in iter_rows_with_context(actual):
        values = [
            tick["value"]
            for tick in before + [row] * include_current
            if tick["value"] is not None
        ]
        expected = (
            [sum(values), max(values), values[-1], values[0]] if values else [None] * 4
        )
        assert [row[name] for name in accumulators] == expected


@pytest.mark.parametrize("timeline", [TINY_CHUNKS, ONE_CHUNK, BURSTY_TIMELINE])
def test_asof_join_matches_latest_row_with_unbounded_lookback(spark, timeline):
    left = random_ticks(2)
    right = [row for row in random_ticks(3, nulls=0.2)[::3] if row["key"] != 2]
    right_df = make_df(spark, TICKS_SCHEMA, right)
    feeds = [
        Feed("whole", right_df, ["seq", "value"]),
        Feed("filled", right_df, "value"),
        Feed("fresh", right_df, ["seq"], tolerance_ms=5),
        Feed(
            "part",
            right_df.selectExpr("*", "seq % 3 AS part"),
            "seq",
            split_by="part",
            variants=(0, 1),
        ),
    ]
    actual = collect_dicts(
        asof_join(make_df(spark, TICKS_SCHEMA, left), feeds, timeline, numbered=True)
    )
    assert len(actual) == len(left)
    right_by_key = group_by_series(right)
    for before, row, _ in iter_rows_with_context(actual):
        candidates = [
            tick
            for tick in right_by_key[row["key"]]
            if tick["timestamp"] <= row["timestamp"]
        ][::-1]
        assert row["row_no"] == len(before)
        assert row["whole"] == next(
            ({"seq": tick["seq"], "value": tick["value"]} for tick in candidates), None
        )
        assert row["filled"] == next(
            (tick["value"] for tick in candidates if tick["value"] is not None), None
        )
        fresh_seq = next(
            (
                tick["seq"]
                for tick in candidates
                if row["timestamp"] - tick["timestamp"] <= 5
            ),
            None,
        )
        assert (row["fresh"] or {}).get("seq") == fresh_seq
        for part in (0, 1):
            assert row[f"part_{part}"] == next(
                (tick["seq"] for tick in candidates if tick["seq"] % 3 == part), None
            )


def test_asof_join_handles_empty_inputs(spark):
    ticks = make_df(spark, TICKS_SCHEMA, random_ticks(4))
    empty_df = make_df(spark, TICKS_SCHEMA, [])
    assert (
        asof_join(empty_df, [Feed("match", ticks, "value")], TINY_CHUNKS).count() == 0
    )
    assert (
        asof_join(ticks, [Feed("match", empty_df, "value")], TINY_CHUNKS)
        .filter("match IS NULL")
        .count()
        == ticks.count()
    )


def test_row_windows_span_multiple_chunks(spark):
    def build_columns(window):
        return {
            "ahead": F.lead("seq", 11).over(window),
            "recent": F.sum("value").over(window.rowsBetween(-9, 0)),
        }

    numbered_df = number_rows(
        make_df(spark, TICKS_SCHEMA, random_ticks(5)), TINY_CHUNKS
    )
    actual = collect_dicts(
        with_rolling_columns(
            numbered_df, ["key"], build_columns, before=9, after=11, chunk_rows=4
        )
    )
    assert len(actual) == len(random_ticks(5))
    for before, row, after in iter_rows_with_context(actual):
        assert row["ahead"] == (after[10]["seq"] if len(after) > 10 else None)
        assert row["recent"] == sum(tick["value"] for tick in [*before[-9:], row])


@pytest.mark.parametrize(
    ("chunk_sizes", "is_burst"),
    [([50, 1], False), ([51, 51, 51], False), ([51, 1], True)],
)
def test_burst_detection_requires_oversized_and_skewed_chunk(
    spark, chunk_sizes, is_burst
):
    ticks = [
        {"key": 0, "timestamp": chunk * 10}
        for chunk, size in enumerate(chunk_sizes)
        for _ in range(size)
    ]
    timeline = Timeline(("key",), chunk_size=10, max_chunk_rows=50)
    assert timeline.checked(make_df(spark, TICKS_SCHEMA, ticks)).has_bursts == is_burst


@pytest.mark.parametrize("timeline", [TINY_CHUNKS, BURSTY_TIMELINE])
def test_neighbours_returns_previous_and_next_rows(spark, timeline):
    ticks = make_df(spark, TICKS_SCHEMA, random_ticks(6)).withColumn(
        BLOCK_COLUMN, F.col("key")
    )
    blocks = Blocks(timeline.checked(ticks))
    actual = collect_dicts(
        blocks.neighbours(
            blocks.neighbours(ticks, ["seq"], "previous_"), ["seq"], "next_", ahead=True
        )
    )
    for before, row, after in iter_rows_with_context(actual):
        assert row["previous_seq"] == (before[-1]["seq"] if before else None)
        assert row["next_seq"] == (after[0]["seq"] if after else None)


@pytest.mark.parametrize("timeline", [TINY_CHUNKS, BURSTY_TIMELINE])
def test_trailing_sums_include_lower_bound_and_exclude_later_ties(spark, timeline):
    ticks = make_df(spark, TICKS_SCHEMA, random_ticks(6))
    overlap_df = with_overlap(ticks, timeline, before=25)
    actual = collect_dicts(
        with_trailing_sums(
            overlap_df, Blocks(timeline.checked(ticks)), ["value"], {"sum": 25}
        )
    )
    assert len(actual) == len(random_ticks(6))
    for before, row, _ in iter_rows_with_context(actual):
        assert row["value_sum"] == sum(
            tick["value"]
            for tick in [*before, row]
            if tick["timestamp"] >= row["timestamp"] - 25
        )


@pytest.mark.parametrize("timeline", [TINY_CHUNKS, BURSTY_TIMELINE])
def test_window_extremes_in_both_directions(spark, timeline):
    actual = collect_dicts(
        with_window_extremes(
            make_df(spark, TICKS_SCHEMA, random_ticks(7)), timeline, "value", 20
        )
    )
    assert len(actual) == len(random_ticks(7))
    for before, row, after in iter_rows_with_context(actual):
        for direction, neighbours in (("past", before), ("future", after)):
            values = [
                tick["value"]
                for tick in [row, *neighbours]
                if abs(tick["timestamp"] - row["timestamp"]) <= 20
            ]
            assert (row[f"{direction}_min"], row[f"{direction}_max"]) == (
                min(values),
                max(values),
            )


@pytest.mark.parametrize(
    ("timeline", "width"),
    [(TINY_CHUNKS, 10), (TINY_CHUNKS, 50), (BURSTY_TIMELINE, 150)],
)
def test_window_moments_are_numerically_stable_for_large_values(spark, timeline, width):
    ticks = [{**row, "value": 1e7 + row["value"] * 0.1} for row in random_ticks(8)]
    actual = collect_dicts(
        with_window_moments(
            make_df(spark, TICKS_SCHEMA, ticks), timeline, "value", width
        )
    )
    assert len(actual) == len(ticks)
    for before, row, after in iter_rows_with_context(actual):
        values = [
            tick["value"]
            for tick in [*before, row, *after]
            if 0 <= row["timestamp"] - tick["timestamp"] < width
        ]
        assert row["mean"] == pytest.approx(statistics.fmean(values), rel=1e-14)
        assert row["variance"] == pytest.approx(
            statistics.pvariance(values), rel=1e-6, abs=0
        )


@pytest.mark.parametrize("timeline", [TINY_CHUNKS, BURSTY_TIMELINE])
def test_extremes_around_sparse_anchors(spark, timeline):
    ticks = random_ticks(9)
    anchors = reference_greedy_selection(ticks, lambda row: row["timestamp"] + 10)
    extremes = {
        "high": Extreme("max", "value", 75),
        "low": Extreme("min", "struct(value, seq)", -40),
    }
    extremes_df = with_anchor_extremes(
        make_df(spark, TICKS_SCHEMA, anchors),
        make_df(spark, TICKS_SCHEMA, ticks),
        timeline,
        extremes,
        10,
    )
    actual = {row["seq"]: row for row in collect_dicts(extremes_df)}
    assert len(actual) == len(anchors)
    for before, row, after in iter_rows_with_context(ticks):
        if row["seq"] in actual:
            future_values = [
                tick["value"]
                for tick in after
                if tick["timestamp"] - row["timestamp"] <= 75
            ]
            past_values = [
                (tick["value"], tick["seq"])
                for tick in before
                if row["timestamp"] - tick["timestamp"] <= 40
            ]
            assert actual[row["seq"]]["high"] == max(future_values, default=None)
            assert tuple((actual[row["seq"]]["low"] or {}).values()) == min(
                past_values, default=()
            )
