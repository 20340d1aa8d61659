"""Streaming jobs. Each processes all available input and returns its output table.

With ``live``, a job runs continuously until it is stopped. The ``progress`` checkpoint directory defaults to a
subdirectory of ``output``; rerunning with the same directories resumes from the checkpoint. A micro-batch reads at most
``batch_files`` input files, so a backlog is processed incrementally and a failure replays only one batch.
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.schemas import INSTRUMENT_KEY
from tickloom.session import resolve_output_dir
from tickloom.sources.bus import MessageBus
from tickloom.sources.ingested import IngestedStore
from tickloom.sources.store import Store
from tickloom.streaming import bars, dedup, equity_floor, health, loader
from tickloom.streaming import live as live_jobs
from tickloom.streaming.collector import Collector
from tickloom.streaming.runner import StreamRunConfig
from tickloom.streaming.saved_lists import EventListStore

BATCH_FILES = 1_000


def _resolve_stream_locations(
    spark: SparkSession, output: str | None, progress: str | None, live: bool
) -> tuple[str, StreamRunConfig]:
    output = resolve_output_dir(spark, output)
    return output, StreamRunConfig(progress or f"{output}/_progress", live)


def collect_market_feeds(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    live: bool = False,
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """Validate the stream of raw venue payloads and publish them as keyed JSON messages."""
    output, run_config = _resolve_stream_locations(spark, output, progress, live)
    collector = Collector(spark, output)
    payloads = Store(spark, data_dir).stream("venue_payloads", batch_files)
    collector.start(payloads, run_config).awaitTermination()
    return collector.messages.read().select(
        "payload_id", "item_no", "stream_key", "timestamp", "data"
    )


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    live: bool = False,
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """Append each valid bus message exactly once to the typed table for its feed and market."""
    output, run_config = _resolve_stream_locations(spark, output, progress, live)
    store = IngestedStore(spark, output)
    messages = Store(spark, data_dir).stream("stream_messages", batch_files)
    loader.load_store(messages, store, run_config).awaitTermination()
    return loader.stored_records(store)


def stream_dedup_trades(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    live: bool = False,
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """Deduplicate trades from the bus, handling both redelivered messages and republished trades."""
    output, run_config = _resolve_stream_locations(spark, output, progress, live)
    dedup.dedup_trades(
        MessageBus(spark, data_dir, batch_files).stream(live), output, run_config
    ).awaitTermination()
    return dedup.DeduplicatedTrades(spark, output).read()


def stream_trade_bars(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    live: bool = False,
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """Aggregate the trade stream into ten-second trade flow bars, updating them for late-arriving trades."""
    output, run_config = _resolve_stream_locations(spark, output, progress, live)
    trades = Store(spark, data_dir).stream("trades", batch_files)
    bars.maintain_trade_bars(trades, output, run_config).awaitTermination()
    return bars.trade_bar_table(spark, output).read()


def stream_price_bars(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    live: bool = False,
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """Track the last mid price per second from the order book stream, handling out-of-order snapshots."""
    output, run_config = _resolve_stream_locations(spark, output, progress, live)
    books = Store(spark, data_dir).stream("orderbook", batch_files)
    bars.maintain_price_bars(books, output, run_config).awaitTermination()
    return bars.price_bar_table(spark, output).read().drop("last_quote")


def stream_collector_health(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    live: bool = False,
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """Sessionize each venue connection's activity; a gap of more than two minutes ends a session."""
    output, run_config = _resolve_stream_locations(spark, output, progress, live)
    feeds = [
        Store(spark, data_dir).stream(feed, batch_files)
        for feed in ("orderbook", "trades")
    ]
    health.track_connection_sessions(feeds, output, run_config).awaitTermination()
    return health.connection_session_table(spark, output).read()


def stream_equity_floor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    live: bool = False,
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """Track each account's equity floor status and the time of its first breach."""
    output, run_config = _resolve_stream_locations(spark, output, progress, live)
    snapshots = Store(spark, data_dir).stream("account_snapshots", batch_files)
    equity_floor.watch_equity_floors(snapshots, output, run_config).awaitTermination()
    return equity_floor.account_table(spark, output).read().drop("days", "version")


def stream_live_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    live: bool = False,
    batch_files: int = BATCH_FILES,
    symbols: list[str] | None = None,
    state: str | None = None,
) -> DataFrame:
    """Compute twenty features per bus message over three seconds of each feed, optionally filtered to ``symbols``.

    If ``state`` points to a snapshot saved by ``compact_live_state``, the first run initialises from it and skips all
    messages up to its highest message id.
    """
    output, run_config = _resolve_stream_locations(spark, output, progress, live)
    initial_state = (
        EventListStore(spark, state).origin()
        if state and not run_config.has_started(spark)
        else None
    )
    live_jobs.journal_features(
        MessageBus(spark, data_dir, batch_files),
        output,
        run_config,
        symbols,
        initial_state,
    ).awaitTermination()
    return live_jobs.feature_table(spark, output).read()


def stream_latest_state(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    live: bool = False,
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """Track each instrument's latest live features and their freshness."""
    output, run_config = _resolve_stream_locations(spark, output, progress, live)
    live_jobs.track_latest_state(
        MessageBus(spark, data_dir, batch_files), output, run_config
    ).awaitTermination()
    return live_jobs.state_table(spark, output).read()


def stream_signals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    live: bool = False,
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """Emit long entry signals on fresh data, throttled to one per instrument every three seconds."""
    output, run_config = _resolve_stream_locations(spark, output, progress, live)
    live_jobs.emit_signals(
        MessageBus(spark, data_dir, batch_files), output, run_config
    ).awaitTermination()
    return live_jobs.signal_table(spark, output).read()


def compact_live_state(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    live: bool = False,
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """Snapshot the live jobs' three-second buffer for each feed, so they can restart from the snapshot alone."""
    output, run_config = _resolve_stream_locations(spark, output, progress, live)
    state_store = EventListStore(spark, output)
    state_store.follow(
        MessageBus(spark, data_dir, batch_files), run_config
    ).awaitTermination()
    entries = state_store.numbered().withColumnRenamed("feed", "target_table")
    return entries.select(
        "msg_id", *INSTRUMENT_KEY, "target_table", "entry_no", "timestamp", "main_value"
    )
