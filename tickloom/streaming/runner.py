"""Start streaming queries that either run indefinitely or stop after processing the available input."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.session import defaulting_to
from tickloom.sources import files

LIVE_INTERVAL = "3 seconds"

# Defaults applied unless the Spark session overrides them. Session windows never close, since a late row may merge
# two, so their state is kept on disk. They also have very few keys, so they must be merged before the shuffle.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_settings_lock = threading.Lock()


@dataclass(frozen=True)
class StreamRunConfig:
    """Stream settings: ``progress`` is the checkpoint and state directory, and ``live`` keeps the query running."""

    progress: str
    live: bool = False

    def has_started(self, spark: SparkSession) -> bool:
        """Return whether the progress directory already contains a query checkpoint."""
        return files.exists(spark, f"{self.progress}/query")

    def start(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Pass each micro-batch of ``df`` to ``write_batch``. The last batch may be replayed after a restart."""
        trigger = (
            {"processingTime": LIVE_INTERVAL} if self.live else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(write_batch)
        )
        # A query copies the session config on start, so the caller's settings can be restored afterwards.
        with _settings_lock, defaulting_to(df.sparkSession, _STREAM_DEFAULTS):
            return writer.start(checkpointLocation=f"{self.progress}/query")
