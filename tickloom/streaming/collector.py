"""Streaming collector that converts raw venue payloads into validated, keyed messages."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.ingest.messages import encode_payloads
from tickloom.ingest.payloads import rejected
from tickloom.operators.running import running, total
from tickloom.operators.timeline import range_partition_and_sort
from tickloom.schemas import TABLE_SCHEMAS
from tickloom.session import run_concurrently, materialize, repartition_for_parsing
from tickloom.sources.batch_tables import AppendTable, SnapshotTable
from tickloom.streaming.runner import StreamRunConfig

_SORT_COLUMNS = ("local_timestamp", "payload_id", "messages")


@dataclass(frozen=True)
class Collector:
    """Publishes to the ``stream_messages`` table under ``output``, which the other streaming jobs can consume."""

    spark: SparkSession
    output: str

    @property
    def messages(self) -> AppendTable:
        """Published messages, each with its source payload ID, item number and event time."""
        schema = f"{TABLE_SCHEMAS['stream_messages']}, payload_id BIGINT, item_no INT, timestamp BIGINT"
        return AppendTable(self.spark, f"{self.output}/stream_messages.parquet", schema)

    @property
    def quarantine(self) -> AppendTable:
        """Rejected payloads, unchanged, with the rejection reason."""
        return AppendTable(
            self.spark,
            f"{self.output}/rejected_payloads.parquet",
            TABLE_SCHEMAS["rejected_payloads"],
        )

    @property
    def totals(self) -> SnapshotTable:
        """Cumulative counts of payloads read, payloads rejected and messages published."""
        return SnapshotTable(
            self.spark,
            f"{self.output}/totals",
            "payloads BIGINT, rejected BIGINT, messages BIGINT",
        )

    def start(self, payloads: DataFrame, run_config: StreamRunConfig) -> StreamingQuery:
        """Publish every record of every valid payload, including duplicates and late arrivals.

        Message IDs are consecutive from 0 in publish order: by batch, then by receive time within each batch.
        """
        return run_config.start(payloads, partial(self._publish, self.totals))

    def _publish(
        self, totals: SnapshotTable, payloads: DataFrame, batch_id: int
    ) -> None:
        encoded_df = materialize(encode_payloads(repartition_for_parsing(payloads)))
        read_count, rejected_count, first_msg_id = (
            totals.before(batch_id).first() if batch_id else (0, 0, 0)
        )
        # The sort order depends only on the payloads, so a replay assigns the same IDs.
        valid_df = encoded_df.filter("array_size(messages) > 0").selectExpr(
            "0 AS bus", *_SORT_COLUMNS
        )
        sorted_df, timeline = range_partition_and_sort(valid_df, ["bus"], _SORT_COLUMNS)
        offsets_df = running(
            sorted_df,
            timeline,
            include_current=False,
            before=total("bigint(array_size(messages))"),
        )
        messages = offsets_df.selectExpr(
            "*", "posexplode(messages) AS (message_no, message)"
        ).selectExpr(
            f"{first_msg_id} + coalesce(before, 0) + message_no AS msg_id",
            "timestamp_millis(local_timestamp) AS published_at",
            "payload_id",
            "message.*",
        )
        updated_totals = encoded_df.selectExpr(
            f"{read_count} + count(*) AS payloads",
            f"{rejected_count} + count(reject_reason) AS rejected",
            f"{first_msg_id} + coalesce(sum(array_size(messages)), 0) AS messages",
        )
        run_concurrently(
            payloads.sparkSession,
            lambda: self.messages.write(messages, batch_id),
            lambda: self.quarantine.write(rejected(encoded_df), batch_id),
            lambda: totals.write(updated_totals, batch_id),
        )
        totals.free(lambda version: version < batch_id - 1)
