"""Message bus source, with streaming reads and replay by message ID range."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import repartition_for_parsing
from tickloom.sources.store import Store

_TABLE = "stream_messages"


@dataclass(frozen=True)
class MessageBus:
    """Reads the ``stream_messages`` table under ``root``, with at most ``batch_files`` files per micro-batch."""

    spark: SparkSession
    root: str
    batch_files: int | None = None

    def stream(self, live: bool, after: int | None = None) -> DataFrame:
        """Stream all messages, or only those with an ID greater than ``after``.

        Unless ``live`` is set, input with few partitions is repartitioned across all cores.
        """
        store = Store(self.spark, self.root)
        messages = store.stream(_TABLE, self.batch_files)
        messages = messages if after is None else messages.filter(f"msg_id > {after}")
        return (
            messages
            if live
            else repartition_for_parsing(messages, like=store.table(_TABLE))
        )

    def replay(self, id_range: range) -> DataFrame:
        """Read the messages in ``id_range``, including duplicates. Parquet statistics let Spark skip other files."""
        return repartition_for_parsing(
            Store(self.spark, self.root)
            .table(_TABLE)
            .filter(f"msg_id BETWEEN {id_range[0]} AND {id_range[-1]}")
        )
