"""Bounded sliding windows, either row-based or time-based.

Spark recomputes a sliding frame for every row, which is too slow for time windows over dense ticks. The time windows
here are built from expanding frames only, so their cost per row is independent of the window length.
"""

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.time import floor_to
from tickloom.operators.blocks import BLOCK_COLUMN, Blocks
from tickloom.operators.relational import gathered, union_all
from tickloom.operators.running import first_non_null, highest, lowest, total
from tickloom.operators.timeline import CHUNK_ROWS, ROW_NO_COLUMN, Timeline
from tickloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Relative tolerance below which a difference between running sums is treated as floating-point error.
ROUNDING_TOLERANCE = 1e-14

_FEW_FRAMES = 2


def with_overlap(
    rows: DataFrame, timeline: Timeline, before: int = 0, after: int = 0
) -> DataFrame:
    """Assign each row to a block in ``BLOCK_COLUMN`` and replicate it to every other block whose windows need it.

    ``before`` and ``after`` are the lookback and lookahead of those windows.
    """
    size = timeline.chunk_size
    first = floor_to(f"{timeline.time} - {after}", size)
    last = floor_to(f"{timeline.time} + {before}", size)
    return rows.withColumn(
        BLOCK_COLUMN, F.explode(F.sequence(first, last, F.lit(size)))
    )


def drop_overlap(rows: DataFrame, timeline: Timeline) -> DataFrame:
    """Drop the replicated rows added by ``with_overlap``."""
    return rows.filter(
        F.col(BLOCK_COLUMN) == floor_to(timeline.time, timeline.chunk_size)
    ).drop(BLOCK_COLUMN)


def with_rolling_columns(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    before: int = 0,
    after: int = 0,
    chunk_rows: int = CHUNK_ROWS,
    row_count: int = 0,
) -> DataFrame:
    """Add window ``columns`` that look at most ``before`` rows back and ``after`` rows ahead.

    ``rows`` must be numbered per key in ``row_no``, which gives equally sized blocks. ``columns`` receives the ordered
    window spec, for use with ``lag``, ``lead`` or a row frame. Pass ``row_count``, if known, to bound the task size.
    """
    timeline = Timeline(tuple(keys), ROW_NO_COLUMN, None, chunk_rows)
    window = Window.partitionBy(BLOCK_COLUMN, *keys).orderBy(ROW_NO_COLUMN)
    overlapping = gathered(
        with_overlap(rows, timeline, before, after), [BLOCK_COLUMN, *keys], row_count
    )
    return drop_overlap(overlapping.withColumns(dict(columns(window))), timeline)


def _compute_block_sums(
    block: pa.Table,
    order: Sequence[str],
    values: Sequence[str],
    widths: Mapping[str, int],
    include_current: bool,
) -> pa.Table:
    """Compute ``with_trailing_sums`` for one block, reusing the same cumulative sums for all widths."""
    block = block.take(
        np.lexsort(
            [block[name].fill_null(-(2**63)).to_numpy() for name in reversed(order)]
        )
    )
    times = block[order[0]].to_numpy()
    ends = np.arange(len(block)) + include_current
    arrays = {
        value: np.append(0, block[value].fill_null(0).to_numpy()) for value in values
    }
    starts = {
        label: times.searchsorted(times - width) for label, width in widths.items()
    }
    sums = {}
    with np.errstate(invalid="ignore", over="ignore"):
        for value, array in arrays.items():
            rounded = np.rint(array) if array.dtype.kind == "f" else array
            int_cumsum, frac_cumsum = rounded.cumsum(), (array - rounded).cumsum()
            tolerance = (
                ROUNDING_TOLERANCE
                * (abs(frac_cumsum) + np.maximum.accumulate(abs(array - rounded)))[ends]
            )
            for label, start in starts.items():
                window_sum = (int_cumsum[ends] - int_cumsum[start]) + (
                    frac_cumsum[ends] - frac_cumsum[start]
                )
                sums[value, label] = np.where(
                    abs(window_sum) < tolerance, 0, window_sum
                )
    for label in widths:
        for value in values:
            block = block.append_column(
                f"{value}_{label}", pa.array(sums[value, label])
            )
    return block


def with_trailing_sums(
    overlapping: DataFrame,
    blocks: Blocks,
    values: Sequence[str],
    widths: Mapping[str, int],
    *,
    include_current: bool = True,
) -> DataFrame:
    """Add a trailing sum ``{value}_{label}`` for each value and window width, or 0 if the window is empty.

    A window covers earlier rows at most its width back and, by default, the current row. The input must come from
    ``with_overlap``; the replicated rows are dropped. Each sum is the difference of two running sums. Integer parts
    add up exactly, so they are summed separately from fractional parts to keep a large value from reducing precision
    in later windows. Values that cancel give exactly 0, because downstream rules test the sign of these sums.

    Spark windows re-aggregate the block for every width, so with many widths each block is summed in NumPy instead.
    """
    timeline = blocks.timeline
    dtypes = dict(overlapping.dtypes)
    double_cols = [value for value in values if dtypes[value] == "double"]
    can_vectorize = {dtypes[value] for value in values} <= {"int", "bigint", "double"}
    can_vectorize &= {dtypes[name] for name in timeline.order} == {"bigint"}
    if len(widths) > _FEW_FRAMES and can_vectorize and not timeline.has_bursts:
        order = timeline.order
        schema = overlapping.schema.toNullable()
        for label in widths:
            for value in values:
                schema.add(
                    f"{value}_{label}", "double" if value in double_cols else "long"
                )
        summed = overlapping.groupBy(*blocks.keys).applyInArrow(
            lambda block: _compute_block_sums(
                block, order, values, widths, include_current
            ),
            schema,
        )
        return drop_overlap(summed, timeline)

    parts = {
        f"_whole_{value}": f"rint({value})" if value in double_cols else value
        for value in values
    }
    parts |= {f"_fraction_{value}": f"{value} - rint({value})" for value in double_cols}
    accumulators = {part: total(expr) for part, expr in parts.items()}
    accumulators |= {
        f"_scale_{value}": highest(f"abs({value} - rint({value}))")
        for value in double_cols
    }

    rows = blocks.running(
        overlapping, timeline.order, accumulators, include_current=include_current
    )
    sum_exprs = []
    for label, width in widths.items():
        rows = blocks.sums_until(
            rows,
            timeline.time,
            -width - 1,
            {f"{part}_{label}": parts[part] for part in parts},
        )
        part_sums = {
            part: f"(coalesce({part}, 0) - coalesce({part}_{label}, 0))"
            for part in parts
        }
        for value in values:
            window_sum = part_sums[f"_whole_{value}"]
            if value in double_cols:
                window_sum = f"{window_sum} + {part_sums[f'_fraction_{value}']}"
                tolerance = (
                    f"{ROUNDING_TOLERANCE}D * (abs(_fraction_{value}) + _scale_{value})"
                )
                window_sum = f"IF(abs({window_sum}) < {tolerance}, 0D, {window_sum})"
            sum_exprs.append(f"{window_sum} AS {value}_{label}")
    return drop_overlap(rows.selectExpr(*overlapping.columns, *sum_exprs), timeline)


def _replicate_into_layers(
    rows: DataFrame, time: str, width: int, layers: Sequence[int], block_size: int
) -> DataFrame:
    """Replicate rows per ``_layer``, offset their time by that many widths, and assign blocks by ``_shifted`` time."""
    return (
        rows.selectExpr("*", f"explode(array({', '.join(map(str, layers))})) AS _layer")
        .selectExpr("*", f"{time} + _layer * {width}L AS _shifted")
        .withColumn(BLOCK_COLUMN, floor_to("_shifted", block_size))
    )


def with_window_extremes(
    rows: DataFrame, timeline: Timeline, value: str, width: int
) -> DataFrame:
    """Add ``past_min``, ``past_max``, ``future_min`` and ``future_max`` of ``value`` within ``width`` of each row.

    Both windows include the current row and their outer bound. With blocks exactly ``width`` long, a window is the
    rest of the row's own block plus part of an adjacent one. Shifting the adjacent blocks by ``width`` onto the current
    block turns those parts into running minima and maxima too, so one pass in each direction computes them all.
    """
    blocks = Blocks(timeline.checked(rows))
    replicated = _replicate_into_layers(rows, timeline.time, width, (-1, 0, 1), width)
    # Shifted copies only contribute their value, so keep the payload columns on the original row alone.
    payload_cols = [
        name
        for name in rows.columns
        if name not in (*timeline.keys, *timeline.order, value)
    ]
    if payload_cols:
        replicated = replicated.selectExpr(
            "*", f"IF(_layer = 0, struct({', '.join(payload_cols)}), NULL) AS _own"
        ).drop(*payload_cols)
    result = blocks.gathered(replicated, copies=3)
    extremes = {"min": (lowest, "least"), "max": (highest, "greatest")}
    order = ["_shifted", "_layer", *timeline.order[1:]]
    passes = [
        (order, {"_past_own": 0, "_future_other": -1}),
        (map(F.desc, order), {"_future_own": 0, "_past_other": 1}),
    ]
    for sort_order, layer_by_prefix in passes:
        columns = {
            f"{prefix}_{kind}": make_accumulator(f"IF(_layer = {layer}, {value}, NULL)")
            for prefix, layer in layer_by_prefix.items()
            for kind, (make_accumulator, _) in extremes.items()
        }
        result = blocks.running(result, list(sort_order), columns)
    extreme_exprs = (
        f"{combine}(_{side}_own_{kind}, _{side}_other_{kind}) AS {side}_{kind}"
        for side in ("past", "future")
        for kind, (_, combine) in extremes.items()
    )
    original_cols = (
        f"_own.{name}" if name in payload_cols else name for name in rows.columns
    )
    return result.filter("_layer = 0").selectExpr(*original_cols, *extreme_exprs)


def with_window_moments(
    rows: DataFrame, timeline: Timeline, value: str, width: int
) -> DataFrame:
    """Add the ``mean`` and population ``variance`` of the non-null ``value`` over the time window (t - width, t].

    A window combines a prefix of the row's own block (layer 0), a suffix of the block one width earlier (layer 1), and
    summaries of the full blocks in between (layer -1). Sums are centred on the first value of the row's block, which is
    in all of that block's windows. This avoids catastrophic cancellation and gives exactly 0 variance for constants.
    """
    size = math.gcd(width, timeline.chunk_size)
    blocks = Blocks(timeline.checked(rows))
    ticks = _replicate_into_layers(rows, timeline.time, width, (0, 1), size)
    summaries = rows.groupBy(
        floor_to(timeline.time, size).alias("_start"), *timeline.keys
    ).agg(
        F.expr(f"min_by({value}, {timeline.time}) AS _opening"),
        F.expr("count(*) AS _weight"),
        F.expr(f"least(greatest(avg({value}), min({value})), max({value})) AS _value"),
        F.expr(f"var_pop({value}) * count(*) AS _squares"),
    )
    # Each summary is also prepended to its own block as layer -2, solely to supply the centring value.
    summaries = summaries.selectExpr(
        "*",
        f"explode(sequence(_start, _start + {width - size}, {size})) AS {BLOCK_COLUMN}",
    )
    points = union_all(
        [
            ticks.selectExpr(
                "*", "1L AS _weight", f"{value} AS _value", "0D AS _squares"
            ),
            summaries.selectExpr(
                "*",
                f"{BLOCK_COLUMN} AS _shifted",
                f"IF({BLOCK_COLUMN} = _start, -2, -1) AS _layer",
            ),
        ]
    )
    points = blocks.gathered(points, copies=2)
    order = ["_shifted", "_layer", "_start", *timeline.order[1:]]
    points = blocks.running(
        points, order, {"_centre": first_non_null("_opening")}
    ).selectExpr("*", "-_shifted AS _reversed")

    deviation = "(_value - _centre)"
    terms = [
        "_weight",
        f"_weight * {deviation}",
        f"_squares + _weight * {deviation} * {deviation}",
    ]
    recent_terms = {
        f"_recent{power}": f"IF(_layer IN (-1, 0), {term}, 0)"
        for power, term in enumerate(terms)
    }
    oldest_terms = {
        f"_oldest{power}": f"IF(_layer = 1, {term}, 0)"
        for power, term in enumerate(terms)
    }
    sums = blocks.sums_until(
        blocks.sums_until(points, "_shifted", 0, recent_terms),
        "_reversed",
        -1,
        oldest_terms,
    )
    count, sum_dev, sum_sq_dev = (
        f"(_recent{power} + coalesce(_oldest{power}, 0))" for power in range(len(terms))
    )
    return sums.filter("_layer = 0").selectExpr(
        *rows.columns,
        f"_centre + {sum_dev} / {count} AS mean",
        f"greatest(({sum_sq_dev} - {sum_dev} * {sum_dev} / {count}) / {count}, 0D) AS variance",
    )
