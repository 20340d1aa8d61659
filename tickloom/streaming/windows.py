"""Maintain window state for the live features across micro-batches, regardless of message arrival order.

The few seconds of events that the features need are stored in a small table and prepended to each micro-batch. A
steady-state batch then takes one shuffle by instrument. Keyed stream state would process a backlog in one task per
instrument, so backlogs use the chunked batch operators instead, which spread the work across the cluster.

No message history is stored. A message whose id is at or below the highest so far is checked against the ranges of seen
ids: a match is a redelivery and has no effect, and anything else is a late message. One that is out of order within its
own instrument rewinds that instrument to an earlier batch's state, and subsequent messages are replayed from the bus.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.features import live
from tickloom.features.live_windows import FEED_KEY, PART_ROWS
from tickloom.ingest.messages import decode_messages
from tickloom.operators.relational import lookup_join, union_all
from tickloom.schemas import INSTRUMENT_KEY
from tickloom.session import (
    run_concurrently,
    materialize,
    materialize_with_counts,
    materialize_with_metrics,
)
from tickloom.sources.batch_tables import AppendTable, RevisableTable, SnapshotTable
from tickloom.sources.bus import MessageBus
from tickloom.sources.store import conform_to_schema
from tickloom.streaming.runner import StreamRunConfig
from tickloom.streaming.seen_ids import SeenIds

_RESUME_POINTS_PER_SCALE = 4
_MIN_ID = -(2**63)


def get_resume_points(batch_id: int) -> list[int]:
    """Return the batch ids a replay can start at, newest first: the last few, then exponentially sparser older ones."""
    scales = [
        _RESUME_POINTS_PER_SCALE**power for power in range(batch_id.bit_length() + 1)
    ]
    resume_points = {
        max(batch_id // scale - offset, 0) * scale
        for scale in scales
        for offset in range(_RESUME_POINTS_PER_SCALE)
    }
    return sorted(resume_points, reverse=True)


def is_steady(events: DataFrame, max_rows: int | None = None) -> bool:
    """Return whether each instrument's events fit in one task.

    ``max_rows`` is an optional upper bound on the total row count. If it is small enough, the scan is skipped.
    """
    if max_rows is not None and max_rows <= PART_ROWS:
        return True
    return (
        events.groupBy(*INSTRUMENT_KEY).count().filter(f"count > {PART_ROWS}").isEmpty()
    )


class LateMessageTracker:
    """Tracks each instrument's minimum out-of-order message id since each resume point (see ``get_resume_points``).

    This takes a few dozen rows per instrument, no matter how many messages are late. Only batches with late messages
    write a new version, and only the last two versions are retained.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._versions = SnapshotTable(
            spark,
            root,
            "exchange_id STRING, symbol STRING, since BIGINT, msg_id BIGINT",
        )

    def write(self, messages: DataFrame, batch_id: int) -> None:
        """Record a batch's late messages. Rows for an expired resume point are merged into the preceding one."""
        previous_version = max(
            (version for version in self._versions.batch_ids() if version < batch_id),
            default=-1,
        )
        new_rows = messages.selectExpr(
            *INSTRUMENT_KEY, "msg_id", f"{batch_id}L AS since"
        )
        resume_point = F.coalesce(
            *(
                F.when(F.col("since") >= start, start)
                for start in get_resume_points(batch_id)
            )
        )
        grouped = union_all(
            [self._versions.batches([previous_version]), new_rows]
        ).groupBy(*INSTRUMENT_KEY, resume_point.alias("since"))
        self._versions.write(grouped.agg(F.expr("min(msg_id) AS msg_id")), batch_id)
        self._versions.free(lambda version: version < previous_version)

    def since(self, resume_point: int) -> DataFrame:
        """Return rows that include each instrument's minimum late ``msg_id`` from ``resume_point`` onwards."""
        return self._versions.read().filter(f"since >= {resume_point}").drop("since")


@dataclass(frozen=True)
class ReplayPlan:
    """Specifies the state that each instrument resumes from in a batch.

    Instruments in ``starts`` rewind to the state before batch ``since``; the rest continue from the previous batch.
    ``starts`` holds each rewound instrument's minimum late ``msg_id``, or is None if no replay is needed.
    """

    batch_id: int
    since: int
    starts: DataFrame | None = None

    def select(self, df: DataFrame, how: str = "left_semi") -> DataFrame:
        """Filter ``df`` to the rewound instruments, or exclude them with ``left_anti``."""
        return lookup_join(
            df,
            self.starts.select(*INSTRUMENT_KEY),
            INSTRUMENT_KEY,
            how,
            materialized=True,
        )

    def carried(self, read_before: Callable[[int], DataFrame]) -> DataFrame:
        """Load each instrument's state as of just before the batch it resumes from, using ``read_before``."""
        latest = read_before(self.batch_id)
        if self.starts is None:
            return latest
        return self.select(latest, "left_anti").unionByName(
            self.select(read_before(self.since))
        )

    def publish(self, df: DataFrame, table: RevisableTable) -> None:
        """Write the batch's results, replacing each rewound instrument's rows from its first late message onwards."""
        if self.starts is not None:
            table.revise(self.starts, self.batch_id)
            start_ids = self.starts.withColumnRenamed("msg_id", "_start")
            df = lookup_join(
                df, start_ids, INSTRUMENT_KEY, "left", materialized=True
            ).filter("(msg_id < _start) IS NOT TRUE")
        table.write(df, self.batch_id)


@dataclass(frozen=True)
class MicroBatchResult:
    """The output of a micro-batch, including its consumed ``messages`` and their latest publish time.

    ``features`` covers all messages after the batch's resume point. ``is_steady`` indicates that each instrument's
    rows fit in one task.
    """

    batch_id: int
    messages: DataFrame
    published_ms: int | None
    features: DataFrame
    is_steady: bool
    rewind: ReplayPlan


def _with_is_ahead(df: DataFrame, state: DataFrame) -> DataFrame:
    """Add ``is_ahead``: whether a row's ``msg_id`` is greater than every id in its instrument's ``state``."""
    max_ids = state.groupBy(*INSTRUMENT_KEY).agg(F.expr("max(msg_id) AS _seen"))
    return lookup_join(df, max_ids, INSTRUMENT_KEY, "left").selectExpr(
        *df.columns, "(msg_id <= _seen) IS NOT TRUE AS is_ahead"
    )


class LiveWindows:
    """Consumes a bus and maintains window state in the progress directory, optionally filtered to ``symbols``.

    If ``initial_state`` provides saved event lists, processing resumes from them and skips all messages up to their
    highest id. The bus's retention period must cover the maximum message lateness.
    """

    def __init__(
        self,
        bus: MessageBus,
        run_config: StreamRunConfig,
        symbols: Collection[str] | None = None,
        initial_state: DataFrame | None = None,
    ):
        self._bus = bus
        self._run = run_config
        self._symbols = symbols
        self._snapshots = []
        self._held = self.snapshots(f"{run_config.progress}/windows", live.EVENT_SCHEMA)
        self._seen = SeenIds(bus.spark, f"{run_config.progress}/seen_ids")
        self._stragglers = LateMessageTracker(
            bus.spark, f"{run_config.progress}/stragglers"
        )
        # Copy the initial state on the first run so that restarts use the same snapshot.
        self._origin = AppendTable(
            bus.spark, f"{run_config.progress}/origin", live.EVENT_SCHEMA
        )
        if initial_state is not None and not run_config.has_started(bus.spark):
            self._origin.write(initial_state, 0)
        self._has_origin = self._origin.last_batch() == 0
        self._extent = lru_cache(maxsize=2)(self._measure_extent)

    def snapshots(self, root: str, schema: str) -> SnapshotTable:
        """Register a table that is rewound with the window state. Its versions are retained only at resume points."""
        self._snapshots.append(SnapshotTable(self._bus.spark, root, schema))
        return self._snapshots[-1]

    def start(self, publish: Callable[[MicroBatchResult], None]) -> StreamingQuery:
        """Pass each micro-batch result to ``publish``. The last batch may be replayed after a restart."""
        messages = self._consumed(
            self._bus.stream(self._run.live, after=self._extent(0)[1])
        )
        return self._run.start(
            messages, lambda batch, batch_id: self._advance(batch, batch_id, publish)
        )

    def _consumed(self, messages: DataFrame) -> DataFrame:
        return live.to_consumed_events(decode_messages(messages), self._symbols).drop(
            "main_value"
        )

    def _held_before(self, batch_id: int) -> DataFrame:
        return self._held.before(batch_id) if batch_id else self._origin.read()

    def _measure_extent(self, batch_id: int) -> tuple[int, int | None]:
        """Return the number of events in the state before a batch, and the highest event id up to that point."""
        if not (batch_id or self._has_origin):
            return 0, None
        return tuple(
            self._held_before(batch_id).selectExpr("count(*)", "max(msg_id)").first()
        )

    def _rewind(
        self, late_candidates: DataFrame, id_range: range, batch_id: int
    ) -> ReplayPlan:
        """Drop redeliveries and find the latest resume point whose state precedes all late messages received since."""
        unseen_ids = self._seen.test(late_candidates, id_range, batch_id).filter(
            "NOT is_seen"
        )
        unseen_ids, counts = materialize_with_counts(unseen_ids, rows="true")
        if not counts["rows"]:
            return ReplayPlan(batch_id, batch_id)
        late_messages = lookup_join(
            late_candidates,
            unseen_ids,
            ["msg_id"],
            "left_semi",
            table_rows=counts["rows"],
        )
        self._stragglers.write(late_messages, batch_id)
        out_of_order = _with_is_ahead(
            self._stragglers.since(batch_id), self._held_before(batch_id)
        ).filter("NOT is_ahead")
        start_ids, counts = materialize_with_counts(
            out_of_order.drop("is_ahead"), rows="true"
        )
        if not counts["rows"]:
            return ReplayPlan(batch_id, batch_id)
        for resume_point in get_resume_points(batch_id)[1:-1]:
            plan = ReplayPlan(batch_id, resume_point, start_ids)
            flagged = _with_is_ahead(
                plan.select(self._stragglers.since(resume_point)),
                self._held_before(resume_point),
            )
            if flagged.filter("NOT is_ahead").isEmpty():
                return plan
        return ReplayPlan(batch_id, 0, start_ids)

    def _replayed(self, plan: ReplayPlan) -> DataFrame:
        """Replay the rewound instruments' events since the resume point, excluding any the stream has yet to deliver."""
        min_late_id = (
            plan.select(self._stragglers.since(plan.since))
            .agg(F.min("msg_id"))
            .first()[0]
        )
        resume_max_id, max_id = (
            self._extent(batch_id)[1] for batch_id in (plan.since, plan.batch_id)
        )
        id_range = range(
            _MIN_ID if resume_max_id is None else min(resume_max_id + 1, min_late_id),
            max_id + 1,
        )
        messages = materialize(self._consumed(self._bus.replay(id_range)))
        delivered_ids = self._seen.test(messages, id_range, plan.batch_id).filter(
            "is_seen"
        )
        delivered_ids, counts = materialize_with_counts(delivered_ids, rows="true")
        if counts["rows"] != self._seen.count(id_range, plan.batch_id):
            raise RuntimeError(
                f"a late message needs the messages from id {id_range[0]} on, which the bus no longer has"
            )
        events = plan.select(messages.filter("feed IS NOT NULL"))
        return materialize(
            lookup_join(
                events,
                delivered_ids,
                ["msg_id"],
                "left_semi",
                table_rows=counts["rows"],
            )
        )

    def _advance(
        self,
        batch: DataFrame,
        batch_id: int,
        publish: Callable[[MicroBatchResult], None],
    ) -> None:
        state_count, max_id = self._extent(batch_id)
        late_filter = (
            "false" if max_id is None else f"feed IS NOT NULL AND msg_id <= {max_id}"
        )
        late_id_bounds = {
            agg: f"{agg}(IF({late_filter}, msg_id, NULL))" for agg in ("min", "max")
        }
        messages, metrics = materialize_with_metrics(
            batch,
            events="count(feed)",
            published_ms="max(published_ms)",
            **late_id_bounds,
        )
        new_events = messages.filter("feed IS NOT NULL")
        plan = ReplayPlan(batch_id, batch_id)
        max_rows = state_count + (metrics["events"] or 0)
        if metrics["min"] is not None:
            plan = self._rewind(
                messages.filter(late_filter),
                range(metrics["min"], metrics["max"] + 1),
                batch_id,
            )
        if plan.starts is not None:
            new_events = new_events.unionByName(self._replayed(plan))
            max_rows = None

        state = plan.carried(self._held_before)
        events = union_all(
            [
                new_events.selectExpr("*", "false AS was_held"),
                state.selectExpr("*", "true AS was_held"),
            ]
        )
        if steady := is_steady(events, max_rows):
            features = live.single_shuffle_features(events)
            next_state = live.retained_events(events, small_lists=True).dropDuplicates(
                ["msg_id", *FEED_KEY]
            )
        else:
            measured = live.measure_lists(conform_to_schema(events, live.EVENT_SCHEMA))
            features = (
                _with_is_ahead(live.live_features(measured), state)
                .filter("is_ahead")
                .drop("is_ahead")
            )
            next_state = live.retained_events(measured)

        def save_state() -> None:
            self._held.write(next_state, batch_id)
            self._extent(batch_id + 1)

        result = MicroBatchResult(
            batch_id, messages, metrics["published_ms"], features, steady, plan
        )
        run_concurrently(
            batch.sparkSession,
            lambda: publish(result),
            save_state,
            lambda: self._seen.write(messages, batch_id),
        )
        retained_versions = {
            batch_id,
            *(resume_point - 1 for resume_point in get_resume_points(batch_id)),
        }
        for table in self._snapshots:
            table.free(lambda version: version not in retained_versions)
