"""Track the uptime of each venue connection as sessions of continuous message delivery."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.time import floor_to
from tickloom.ingest.audit import UNHEALTHY_AFTER_MS
from tickloom.operators.relational import union_all
from tickloom.session import materialize
from tickloom.sources.batch_tables import SnapshotTable
from tickloom.streaming.runner import StreamRunConfig

_CONNECTION_KEY = ("exchange_id", "mkt_type")


def connection_session_table(spark: SparkSession, root: str) -> SnapshotTable:
    """Return the output table of ``track_connection_sessions``."""
    schema = """exchange_id STRING, mkt_type STRING, first_received BIGINT, last_received BIGINT, message_count BIGINT,
        went_silent BOOLEAN"""
    return SnapshotTable(spark, root, schema)


def preaggregate_messages(messages: DataFrame, max_gap_ms: int) -> DataFrame:
    """Pre-aggregate messages into fewer rows that produce the same sessions, with counts in the ``messages`` column.

    Spark sorts all rows in a task to compute session windows. A time bucket spanning ``max_gap_ms`` cannot contain a
    longer gap, so only its first and last timestamps are needed.
    """
    aggregations = [
        ("local_timestamp", "min"),
        ("local_timestamp", "max"),
        ([], "count_all"),
    ]

    def aggregate_buckets(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket_stats = (
                pa.table(batch)
                .group_by([*_CONNECTION_KEY, "span"], use_threads=False)
                .aggregate(aggregations)
            )
            yield from bucket_stats.rename_columns(
                [*_CONNECTION_KEY, "span", "first", "last", "size"]
            ).to_batches()

    bucketed_df = messages.select(
        *_CONNECTION_KEY, "local_timestamp", floor_to("local_timestamp", max_gap_ms + 1)
    )
    schema = "exchange_id STRING, mkt_type STRING, span BIGINT, first BIGINT, last BIGINT, size BIGINT"
    return (
        bucketed_df.toDF(*_CONNECTION_KEY, "local_timestamp", "span")
        .mapInArrow(aggregate_buckets, schema)
        .selectExpr(
            *_CONNECTION_KEY,
            "stack(2, first, size, last, 0L) AS (local_timestamp, messages)",
        )
    )


def track_connection_sessions(
    feeds: Sequence[DataFrame],
    output_path: str,
    run_config: StreamRunConfig,
    max_gap_ms: int = UNHEALTHY_AFTER_MS,
) -> StreamingQuery:
    """Maintain one row per connection and session, where a gap longer than ``max_gap_ms`` ends a session.

    ``went_silent`` is set once any connection receives a message more than ``max_gap_ms`` after the session's last one.
    The table has only one row per outage, so it is fully rewritten on every batch, which also lets a late row merge two
    sessions.
    """
    table = connection_session_table(feeds[0].sparkSession, output_path)
    session_window = F.session_window(
        F.timestamp_millis("local_timestamp"), f"{max_gap_ms} milliseconds"
    )
    messages = union_all(
        feed.selectExpr(*_CONNECTION_KEY, "bigint(local_timestamp) AS local_timestamp")
        for feed in feeds
    )
    sessions = (
        preaggregate_messages(messages, max_gap_ms)
        .groupBy(*_CONNECTION_KEY, session_window)
        .agg(
            F.expr("min(local_timestamp) AS first_received"),
            F.expr("max(local_timestamp) AS last_received"),
            F.expr("sum(messages) AS message_count"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        now = batch_df.agg(F.max("last_received")).first()[0]
        table.write(
            batch_df.withColumn(
                "went_silent", F.lit(now) - F.col("last_received") > max_gap_ms
            ),
            batch_id,
        )

    return run_config.start(sessions, write_batch, "complete")
