"""Compute the time spans and trailing flows of a live consumer's buffers in bounded-size partitions.

A message that leaves its buffer ready (spanning at least ``MIN_SPAN_MS``) is at most one second behind the ``clock``,
the maximum timestamp seen. Each of its windows is therefore all messages so far with a timestamp at or after a lower
bound, ``since``, in the last three seconds. A partition's contribution to later windows thus fits in one summary row per
millisecond of that range, regardless of its message count. Spark accumulates these summaries across partitions, and
each partition resumes from its accumulated history.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.features.flow import TRAILING_WIDTHS_S
from tickloom.functions.book import TOP_COLUMNS, order_flow_step
from tickloom.functions.time import SECOND_MS, floor_to
from tickloom.operators.rolling import ROUNDING_TOLERANCE
from tickloom.operators.timeline import POSITION_COLUMN
from tickloom.schemas import INSTRUMENT_KEY
from tickloom.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

RETENTION_MS = 3_000
MIN_SPAN_MS = 2_000
PART_ROWS = 65_536

FEED_KEY = (*INSTRUMENT_KEY, "feed")

_PART_KEY = ("_part", *FEED_KEY)
_EMPTY_HISTORY = pa.schema(
    {
        "since": pa.int64(),
        "opened": pa.int64(),
        **dict.fromkeys(["flow", *TOP_COLUMNS], pa.float64()),
    }
).empty_table()

StepFn = Callable[[np.ndarray | int, np.ndarray | int], np.ndarray]


def _flow_terms(
    entries: pa.Table, history: pa.Table = _EMPTY_HISTORY
) -> tuple[np.ndarray, StepFn]:
    """Return each entry's flow when it is first in a window, and a function for its flow after another entry.

    A trade contributes its signed turnover in both cases. A book contributes 0 when first, and otherwise the
    ``order_flow_step`` from the previous entry. Rows of ``history`` are indexed after ``entries``.
    """
    if not entries["best_bid"][0].is_valid:
        turnover = entries["value"].to_numpy()
        return turnover, lambda _, curr: turnover[curr]
    bid, ask, bid_volume, ask_volume = (
        np.append(entries[name], history[name]) for name in TOP_COLUMNS
    )

    def compute_step(prev, curr):
        bid_flow = (bid[curr] >= bid[prev]) * bid_volume[curr] - (
            bid[curr] <= bid[prev]
        ) * bid_volume[prev]
        ask_flow = (ask[curr] <= ask[prev]) * ask_volume[curr] - (
            ask[curr] >= ask[prev]
        ) * ask_volume[prev]
        return bid_flow - ask_flow

    return np.zeros(len(entries)), compute_step


def _running_sums(entries: np.ndarray, step_fn: StepFn) -> np.ndarray:
    """Return the cumulative sums of the steps between consecutive indices in ``entries``.

    As in ``with_trailing_sums``, the fractional and integer parts are summed separately.
    """
    return np.cumsum(
        np.modf(np.append(0.0, step_fn(entries[:-1], entries[1:]))), axis=1
    )


def _window_sums(
    timestamps: np.ndarray,
    ready_idx: np.ndarray,
    width_ms: int,
    initial_flow: np.ndarray,
    step_fn: StepFn,
) -> np.ndarray:
    """Sum ``initial_flow`` and the steps between consecutive window entries for each message in ``ready_idx``.

    Most windows are contiguous slices of the partition. Those that exclude a late entry are recomputed without it,
    once per distinct timestamp, so an entry is visited at most once per millisecond that it is retained.
    """
    lower_bounds = timestamps - width_ms
    first_idx = np.maximum.accumulate(timestamps).searchsorted(lower_bounds)
    frac_sums, int_sums = _running_sums(np.arange(len(timestamps)), step_fn)
    sums = (
        initial_flow
        + (int_sums - int_sums[first_idx])
        + (frac_sums - frac_sums[first_idx])
    )

    noncontiguous_idx = ready_idx[
        np.sort(timestamps).searchsorted(lower_bounds[ready_idx]) > first_idx[ready_idx]
    ]
    noncontiguous_idx = noncontiguous_idx[
        np.argsort(timestamps[noncontiguous_idx], kind="stable")
    ]
    for group_idx in np.split(
        noncontiguous_idx,
        np.unique(timestamps[noncontiguous_idx], return_index=True)[1],
    )[1:]:
        start = first_idx[group_idx[0]]
        end = group_idx[-1] + 1
        in_window_idx = start + np.flatnonzero(
            timestamps[start:end] >= lower_bounds[group_idx[0]]
        )
        group_frac_sums, group_int_sums = _running_sums(in_window_idx, step_fn)[
            :, in_window_idx.searchsorted(group_idx)
        ]
        sums[group_idx] = initial_flow[group_idx] + group_int_sums + group_frac_sums
    scale = np.abs(initial_flow) + np.maximum.accumulate(np.abs(frac_sums))
    return np.where(np.abs(sums) < ROUNDING_TOLERANCE * scale, 0.0, sums)


def _compute_part_windows(entries: pa.Table, history: pa.Table) -> pa.Table:
    """Add ``span_ms`` and the trailing flows to each message in one partition of one feed.

    The flows are only valid where the span is at least ``MIN_SPAN_MS``.
    """
    entries = entries.sort_by("msg_id")
    history = history.sort_by("since")
    timestamps = entries["timestamp"].to_numpy()
    clock = entries["clock"].to_numpy()
    history_bounds = history["since"].to_numpy()
    first_entry_flow, step_fn = _flow_terms(entries, history)

    def find_window_starts(
        lower_bounds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return local start indices, a mask of windows that began in an earlier partition, and their history indices."""
        has_history = np.isin(lower_bounds, history_bounds)
        return (
            np.maximum.accumulate(timestamps).searchsorted(lower_bounds),
            has_history,
            history_bounds.searchsorted(lower_bounds[has_history]),
        )

    first_idx, has_history, history_idx = find_window_starts(clock - RETENTION_MS)
    spans = timestamps - timestamps[first_idx]
    spans[has_history] = (
        timestamps[has_history] - history["opened"].to_numpy()[history_idx]
    )
    entries = entries.append_column("span_ms", pa.array(spans))
    ready_idx = np.flatnonzero(spans >= MIN_SPAN_MS)
    for width in TRAILING_WIDTHS_S:
        first_idx, has_history, history_idx = find_window_starts(
            timestamps - width * SECOND_MS
        )
        initial_flow = first_entry_flow[first_idx]
        initial_flow[has_history] = history["flow"].to_numpy()[history_idx] + step_fn(
            len(timestamps) + history_idx, first_idx[has_history]
        )
        flow = _window_sums(
            timestamps, ready_idx, width * SECOND_MS, initial_flow, step_fn
        )
        entries = entries.append_column(f"flow_{width}s", pa.array(flow))
    return entries


def _last_entries(events: pa.Table, feed: str, fields: Sequence[str]) -> pa.Array:
    """Forward-fill the ``fields`` of one feed across an instrument's ``events``; null where its latest entry is stale."""
    in_feed = pc.equal(events["feed"], feed).to_numpy()
    feed_events, positions = events.filter(in_feed), np.cumsum(in_feed) - 1
    last_idx = pa.array(positions, mask=positions < 0)
    if "span_ms" in fields:
        timestamps = feed_events["timestamp"].to_numpy()
        clock = np.maximum.accumulate(timestamps)
        is_fresh = timestamps >= clock - RETENTION_MS
        feed_events = _compute_part_windows(
            feed_events.append_column("clock", pa.array(clock)).filter(is_fresh),
            _EMPTY_HISTORY,
        )
        last_idx = pa.array(np.cumsum(is_fresh) - 1, mask=~is_fresh).take(last_idx)
    return pa.StructArray.from_arrays(
        [feed_events[name].combine_chunks() for name in fields], fields
    ).take(last_idx)


def make_instrument_kernel(schema: pa.Schema) -> Callable[[pa.Table], pa.Table]:
    """Build an ``applyInArrow`` function that processes all events of an instrument as one group.

    It deduplicates by ``msg_id`` and emits a state row for each event after the last one flagged ``was_held``. Each
    struct in ``schema`` is named after a feed and holds its latest entry. Structs with ``span_ms`` are buffered feeds.
    """
    fields_by_feed = {
        column.name: column.type.names
        for column in schema
        if pa.types.is_struct(column.type)
    }
    buffered_feeds = {
        feed for feed, fields in fields_by_feed.items() if "span_ms" in fields
    }

    def compute_states(events: pa.Table) -> pa.Table:
        if not buffered_feeds.issubset(events["feed"].unique().to_pylist()):
            return schema.empty_table()
        retained_ids = events.filter(events["was_held"])["msg_id"].to_numpy()
        msg_ids, first_idx = np.unique(events["msg_id"].to_numpy(), return_index=True)
        events = events.take(first_idx)
        columns = [
            (
                _last_entries(events, name, fields_by_feed[name])
                if name in fields_by_feed
                else events[name]
            )
            for name in schema.names
        ]
        return pa.table(columns, schema=schema).slice(
            msg_ids.searchsorted(retained_ids.max(), "right")
            if len(retained_ids)
            else 0
        )

    return compute_states


def _summarise_part(entries: pa.Table) -> pa.Table:
    """Return one summary row per lower bound (``since``) of a window that can cross this partition's boundaries.

    Bounds that later partitions may need carry the ``flow`` and the first and last of the entries at or after the
    bound. Bounds that this partition needs from earlier ones are flagged ``asked``.
    """
    entries = entries.sort_by("msg_id")
    timestamps = entries["timestamp"].to_numpy()
    clock = entries["clock"].to_numpy()
    (first_entry_flow, step_fn), retained_idx = _flow_terms(entries), np.flatnonzero(
        timestamps >= clock[-1] - RETENTION_MS
    )
    cutoffs = np.unique(timestamps[retained_idx])
    summaries = []
    for cutoff in cutoffs:
        retained_idx = retained_idx[timestamps[retained_idx] >= cutoff]
        summaries.append(
            (
                retained_idx[0],
                retained_idx[-1],
                first_entry_flow[retained_idx[0]]
                + _running_sums(retained_idx, step_fn)[:, -1].sum(),
            )
        )

    required_bounds = np.concatenate(
        [
            clock - RETENTION_MS,
            *(timestamps - width * SECOND_MS for width in TRAILING_WIDTHS_S),
        ]
    )
    required_bounds = required_bounds[required_bounds <= clock[0]]
    provided_bounds = np.arange(clock[-1] - RETENTION_MS, cutoffs[-1] + 1)
    lower_bounds = np.union1d(required_bounds, provided_bounds)
    summary_idx = pa.array(
        cutoffs.searchsorted(lower_bounds), mask=~np.isin(lower_bounds, provided_bounds)
    )
    first_idx, last_idx, flow = (
        pa.array(values).take(summary_idx) for values in zip(*summaries)
    )
    return pa.table(
        {
            **{key: pa.repeat(entries[key][0], len(lower_bounds)) for key in _PART_KEY},
            "since": lower_bounds,
            "asked": np.isin(lower_bounds, required_bounds),
            "opened": entries["timestamp"].take(first_idx),
            "flow": flow,
            **{f"first_{name}": entries[name].take(first_idx) for name in TOP_COLUMNS},
            **{f"last_{name}": entries[name].take(last_idx) for name in TOP_COLUMNS},
        }
    )


def _build_part_histories(partitioned: DataFrame) -> DataFrame:
    """Accumulate the summaries of earlier partitions for each partition and lower bound (``since``).

    Each row holds the first timestamp (``opened``), total ``flow`` and last top of book of the earlier entries in range.
    """
    book_ddl = ", ".join(
        f"{prefix}_{name} DOUBLE"
        for prefix in ("first", "last")
        for name in TOP_COLUMNS
    )
    key_ddl = partitioned.select(*_PART_KEY).schema.toNullable().toDDL()
    schema = f"{key_ddl}, since BIGINT, asked BOOLEAN, opened BIGINT, flow DOUBLE, {book_ddl}"
    preceding_window = (
        Window.partitionBy("since", *FEED_KEY)
        .orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flow_increment = F.col("flow") + F.coalesce(
        order_flow_step(new="first_"), F.lit(0.0)
    )
    return (
        partitioned.groupBy(*_PART_KEY)
        .applyInArrow(_summarise_part, schema)
        .withColumns(
            {
                name: F.last(f"last_{name}", True).over(preceding_window)
                for name in TOP_COLUMNS
            }
        )
        .withColumns(
            {
                "flow": F.sum(flow_increment).over(preceding_window),
                "opened": F.first("opened", True).over(preceding_window),
            }
        )
        .filter("asked AND opened IS NOT NULL")
        .select(*_PART_KEY, *_EMPTY_HISTORY.column_names)
    )


def with_windows(messages: DataFrame, part_rows: int | None) -> DataFrame:
    """Add ``span_ms`` and the trailing flows to non-stale ``messages``, which must have a position and a ``clock``.

    Messages are split into partitions of ``part_rows`` positions. Pass None if each feed fits in a single partition.
    """
    window_fields = [
        "span_ms BIGINT",
        *(f"flow_{width}s DOUBLE" for width in TRAILING_WIDTHS_S),
    ]
    schema = ", ".join([messages.schema.toNullable().toDDL(), *window_fields])
    if part_rows is None:
        return messages.groupBy(*FEED_KEY).applyInArrow(
            lambda entries: _compute_part_windows(entries, _EMPTY_HISTORY), schema
        )
    partitioned = materialize(
        messages.withColumn("_part", floor_to(POSITION_COLUMN, part_rows))
    )
    cogrouped = partitioned.groupBy(*_PART_KEY).cogroup(
        materialize(_build_part_histories(partitioned)).groupBy(*_PART_KEY)
    )
    return cogrouped.applyInArrow(
        lambda entries, history: _compute_part_windows(
            entries.drop_columns("_part"), history
        ),
        schema,
    )
