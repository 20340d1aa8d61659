"""Minima and maxima of a dense series over long windows before and after sparse anchor rows."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.time import floor_to
from tickloom.operators.relational import NUM_SALTS, gathered
from tickloom.operators.timeline import Timeline


@dataclass(frozen=True)
class Extreme:
    """The min or max of the SQL ``value`` over ticks up to ``reach`` after an anchor (before it, if negative).

    The window includes its outer bound and excludes the anchor's own tick. Use a struct value to also capture where
    the extreme occurred.
    """

    kind: Literal["min", "max"]
    value: str
    reach: int


def with_anchor_extremes(
    anchors: DataFrame,
    ticks: DataFrame,
    timeline: Timeline,
    extremes: Mapping[str, Extreme],
    spacing: int,
) -> DataFrame:
    """Add one column per extreme to ``anchors``, which must be at least ``spacing`` apart. Empty windows give null.

    This is a range join with time bins of size ``spacing``. A bin that is fully inside or outside each window is joined
    as one pre-aggregated row; only bins containing a window boundary are joined at tick level. A bin holds at most one
    anchor, so each tick joins to a bounded number of anchors regardless of window length. If the ticks contain a burst,
    each bin is salted across several tasks. Both inputs are read more than once.
    """
    keys = timeline.keys
    time = timeline.time
    tie = timeline.tie
    offsets = sorted({0, *(extreme.reach for extreme in extremes.values())})
    boundary_bins = [floor_to(f"{time} + {offset}", spacing) for offset in offsets]
    anchor_bins = (
        anchors.withColumn(
            "_bin",
            F.explode(F.sequence(boundary_bins[0], boundary_bins[-1], F.lit(spacing))),
        )
        .withColumn(
            "_by_tick", F.array_contains(F.array(*boundary_bins), F.col("_bin"))
        )
        .selectExpr("_bin", *keys, "_by_tick", f"{time} AS _time", f"{tie} AS _tie")
    )

    tick_values = ticks.withColumn("_bin", floor_to(time, spacing)).selectExpr(
        "_bin",
        *keys,
        "true AS _by_tick",
        time,
        tie,
        *(f"{e.value} AS {name}" for name, e in extremes.items()),
    )
    bin_summaries = (
        tick_values.groupBy("_bin", *keys)
        .agg(*(F.expr(f"{e.kind}({name}) AS {name}") for name, e in extremes.items()))
        .selectExpr("*", "false AS _by_tick", f"_bin AS {time}", f"0L AS {tie}")
    )

    def in_window_sql(offset: int) -> str:
        comparison = ">" if offset > 0 else "<"
        direction_predicate = f"({time} {comparison} _time OR ({time} = _time AND {tie} {comparison} _tie))"
        return f"{direction_predicate} AND abs({time} - _time) <= {abs(offset)}"

    candidates, join_keys = tick_values.unionByName(bin_summaries), [
        "_bin",
        *keys,
        "_by_tick",
    ]
    timeline = timeline.checked(ticks)
    if timeline.has_bursts:
        candidates = candidates.withColumn(
            "_salt", F.pmod(F.hash(tie), F.lit(NUM_SALTS))
        )
        anchor_bins, join_keys = anchor_bins.withColumn(
            "_salt", F.expr(f"explode(sequence(0, {NUM_SALTS - 1}))")
        ), [*join_keys, "_salt"]
    candidates, anchor_bins = (
        gathered(df, join_keys, timeline.row_count) for df in (candidates, anchor_bins)
    )
    anchor_extremes = (
        candidates.join(anchor_bins.hint("shuffle_hash"), join_keys)
        .groupBy("_tie", "_time", *keys)
        .agg(
            *(
                F.expr(
                    f"{e.kind}(IF({in_window_sql(e.reach)}, {name}, NULL)) AS {name}"
                )
                for name, e in extremes.items()
            )
        )
        .withColumnsRenamed({"_time": time, "_tie": tie})
    )
    return anchors.join(anchor_extremes, [tie, time, *keys], "left").selectExpr(
        *anchors.columns, *extremes
    )
