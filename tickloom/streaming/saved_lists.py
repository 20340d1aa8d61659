"""Persist a live consumer's buffers (three seconds of each feed), the only state that live jobs need to restart."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.features import live
from tickloom.features.live_windows import FEED_KEY
from tickloom.ingest.messages import decode_messages
from tickloom.operators.relational import union_all
from tickloom.operators.running import number_rows
from tickloom.operators.timeline import POSITION_COLUMN, range_partition_and_sort
from tickloom.session import materialize, materialize_with_metrics
from tickloom.sources.batch_tables import MergedTable, SnapshotTable
from tickloom.sources.bus import MessageBus
from tickloom.streaming.live import MAX_FEATURE_AGE_MS
from tickloom.streaming.runner import StreamRunConfig
from tickloom.streaming.windows import is_steady

_REPORT_SCHEMA = "batch_id BIGINT, events BIGINT, entries_held BIGINT, elapsed_ms BIGINT, within_limit BOOLEAN"


def _decode_events(messages: DataFrame) -> DataFrame:
    return live.to_consumed_events(decode_messages(messages, live.LIVE_TABLES)).filter(
        "feed IS NOT NULL"
    )


def _lists(events: DataFrame, max_rows: int | None = None) -> DataFrame:
    return live.buffer_entries(events, is_steady(events, max_rows)).dropDuplicates(
        ["msg_id", *FEED_KEY]
    )


def _find_min_new_head_id(updated: DataFrame, previous: DataFrame) -> int | None:
    """Return the minimum head id of the lists that start earlier in ``updated`` than in ``previous``, if any."""
    ids = union_all(
        [
            updated.selectExpr(*FEED_KEY, "msg_id AS new_id"),
            previous.selectExpr(*FEED_KEY, "msg_id AS old_id"),
        ]
    )
    heads = ids.groupBy(*FEED_KEY).agg(
        F.expr("IF(min(new_id) < min(old_id), min(new_id), NULL) AS head")
    )
    return heads.agg(F.min("head")).first()[0]


class EventListStore:
    """Stores each instrument's six event lists under ``root``, with all the fields that the features need.

    Each micro-batch writes a full snapshot atomically, so an interruption leaves either the old state or the new one.
    Only the last two snapshots are retained.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.entries = SnapshotTable(
            spark, f"{root}/entries", f"{live.EVENT_SCHEMA}, main_value DOUBLE"
        )
        self.report = MergedTable(
            spark, f"{root}/report", _REPORT_SCHEMA, "batch_id", lambda df: df
        )

    def origin(self) -> DataFrame:
        """Return the latest state to resume from. Raise if missing, so a wrong path is not treated as a fresh start."""
        if self.entries.last_batch() < 0:
            raise FileNotFoundError(f"no state has been saved in {self.entries.root}")
        return self.entries.read()

    def numbered(self) -> DataFrame:
        """Return the latest state, with each list's entries numbered from 0 in ``entry_no``."""
        return number_rows(
            *range_partition_and_sort(self.entries.read(), FEED_KEY, ["msg_id"]),
            "entry_no",
        ).drop(POSITION_COLUMN)

    def follow(self, bus: MessageBus, run_config: StreamRunConfig) -> StreamingQuery:
        """Update the state from ``bus``, recording each batch's size, duration and freshness check in ``report``.

        The lists are derived from the previous state and the batch alone, even with redeliveries or late messages. The
        exception is a late message that becomes the head of its list: previously evicted entries that follow it must
        now be retained, so they are replayed from the bus.
        """

        def update_state(batch: DataFrame, batch_id: int) -> None:
            start_time = time.monotonic()
            state = self.entries.before(batch_id)
            state_count, max_id = (
                state.selectExpr("count(*)", "max(msg_id)").first()
                if batch_id
                else (0, None)
            )
            events, metrics = materialize_with_metrics(
                batch, size="count(*)", least_id="min(msg_id)"
            )
            batch_size = metrics["size"] or 0
            updated = _lists(events.unionByName(state), state_count + batch_size)
            if state_count and batch_size and metrics["least_id"] < max_id:
                updated = materialize(updated)
                if (head_id := _find_min_new_head_id(updated, state)) is not None:
                    updated = _lists(
                        union_all(
                            [
                                events,
                                state,
                                materialize(
                                    _decode_events(
                                        bus.replay(range(head_id, max_id + 1))
                                    )
                                ),
                            ]
                        )
                    )
            self.entries.write(updated, batch_id)

            elapsed_ms = round((time.monotonic() - start_time) * 1_000)
            values = (
                batch_id,
                batch_size,
                "count(*)",
                elapsed_ms,
                elapsed_ms <= MAX_FEATURE_AGE_MS,
            )
            names = (column.split()[0] for column in _REPORT_SCHEMA.split(","))
            self.report.write(
                self.entries.before(batch_id + 1)
                .selectExpr(*map(str, values))
                .toDF(*names),
                batch_id,
            )
            self.entries.free(lambda version: version < batch_id - 1)

        return run_config.start(
            _decode_events(bus.stream(run_config.live)), update_state
        )
