"""Jobs that normalise, validate, repair, audit and consolidate market data."""

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.time import utc_day
from tickloom.ingest import archives, audit, payloads
from tickloom.ingest.archive_index import ArchiveIndex
from tickloom.ingest.consolidate import (
    DayToClose,
    close_day,
    consolidate,
    export_finished_days,
    lake_inventory,
)
from tickloom.ingest.messages import decode_messages, encode_payloads
from tickloom.ingest.repair import Repair
from tickloom.operators.relational import first_per_key, top_k, union_all
from tickloom.schemas import FEEDS, SERIES_KEY
from tickloom.session import materialize, repartition_for_parsing, resolve_output_dir
from tickloom.sources.day_store import DailyFeedStore
from tickloom.sources.feeds import open_feeds
from tickloom.sources.lake import Lake
from tickloom.sources.scope import FULL_SCOPE, Scope, SeriesSlice
from tickloom.sources.store import Store, TableProvider
from tickloom.sources.zip_archives import Dates, open_archives

# Defaults for ``table_slice``: one day of the most active swap, and a trade id range from its spot market.
DEFAULT_SLICES = (
    SeriesSlice(
        "basalt", "BTC/USDT", "swap", "time", 1_741_219_200_000, 1_741_305_600_000
    ),
    SeriesSlice("basalt", "BTC/USDT", "spot", "id", 192_500_000_000, 1_660_000_000_000),
)

NameFilter = Sequence[str] | None


def _normalize(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    judge: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    validation_results = materialize(
        judge(repartition_for_parsing(Store(spark, data_dir).table("venue_payloads")))
    )
    Store(spark, resolve_output_dir(spark, output)).append_new(
        "rejected_payloads", payloads.rejected(validation_results), "payload_id"
    )
    return payloads.accepted_records(validation_results)


def normalize_books(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw order book payloads into validated 20-level records. Write rejects under ``output``."""
    return _normalize(spark, data_dir, output, payloads.judge_books)


def normalize_trades(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw trade payloads into one validated record per trade. Write rejects under ``output``."""
    return _normalize(spark, data_dir, output, payloads.judge_trades)


def normalize_derivatives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw payloads into mark price, funding and open interest records. Write rejects under ``output``."""
    return _normalize(spark, data_dir, output, payloads.judge_derivatives)


def normalize_liquidations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw forced-order payloads into liquidation records. Write rejects under ``output``."""
    return _normalize(spark, data_dir, output, payloads.judge_liquidations).drop(
        "mkt_type"
    )


def rejected_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw payloads from all channels that fail validation, with the rejection reason."""
    return payloads.rejected(
        encode_payloads(Store(spark, data_dir).table("venue_payloads"))
    )


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bus message's target table, validation status and invalid field, if any."""
    decoded = decode_messages(
        repartition_for_parsing(Store(spark, data_dir).table("stream_messages"))
    )
    return decoded.select("msg_id", "target_table", "status", "bad_field").distinct()


def retained_messages(
    spark: SparkSession, data_dir: str, max_length: int = 1_000
) -> DataFrame:
    """Return the latest ``max_length`` messages per key, as a capped bus would retain; ``recency`` 1 is the newest."""
    messages = Store(spark, data_dir).table("stream_messages")
    deduplicated = messages.select("stream_key", "msg_id", "published_at").distinct()
    return top_k(
        deduplicated, ["stream_key"], [F.desc("msg_id")], max_length, "recency"
    )


def normalize_trade_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the venues' daily trade files into a common schema."""
    return archives.archived_trades(open_archives(spark, data_dir))


def normalize_trade_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse paginated JSON trade history into the common schema, filtered to its day and deduplicated across pages."""
    return archives.paged_trades(open_archives(spark, data_dir))


def table_slice(
    spark: SparkSession,
    data_dir: str,
    table: str = "trades",
    columns: NameFilter = None,
    slices: Sequence[SeriesSlice] = DEFAULT_SLICES,
) -> DataFrame:
    """Return the unmodified stored rows in ``slices``, each of which is a time or trade id range of one series.

    By default, all columns except the receive time and the venue's trade sequence number are read. In a lake or a
    compacted store, days whose bounds do not overlap a slice are pruned, and the range filter is pushed down.
    """
    feeds = open_feeds(spark, data_dir)
    df = union_all(
        feeds.table(table, series_slice).select(
            F.lit(series_slice.kind).alias("range_kind"), "*"
        )
        for series_slice in slices
    )
    return (
        df.select("range_kind", *columns)
        if columns
        else df.drop("local_timestamp", "trade_sequence")
    )


def dedup_trades(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Deduplicate trades by series and trade id, keeping the earliest row and counting occurrences in ``copies``."""
    columns = ["seq", *SERIES_KEY, "timestamp", "trade_id", "side", "price", "amount"]
    trades = open_feeds(spark, data_dir, scope).table("trades").select(*columns)
    return first_per_key(
        trades, ["trade_id", *SERIES_KEY], ["timestamp", "seq"], count_as="copies"
    )


def _open_repair_store(
    spark: SparkSession, data_dir: str, output: str
) -> Store | DailyFeedStore:
    """Open the compacted store at ``output``, falling back to a working copy there of the feeds in ``data_dir``."""
    if DailyFeedStore.is_at(spark, output):
        return DailyFeedStore(spark, output)
    return Store(spark, f"{output}/store", base=open_feeds(spark, data_dir))


def _build_working_copy_repair(
    spark: SparkSession,
    data_dir: str,
    output: str,
    venues: NameFilter,
    symbols: NameFilter,
    dates: Dates = None,
) -> Repair:
    archive_lines = open_archives(spark, data_dir, Scope(venues, symbols), dates)
    return Repair(
        _open_repair_store(spark, data_dir, output), archive_lines, f"{output}/patches"
    )


def trade_gap_repair(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    venues: NameFilter = None,
    symbols: NameFilter = None,
) -> DataFrame:
    """Stage official trades the collectors missed, backfill them into a working copy of the store, and return them."""
    backfilled = _build_working_copy_repair(
        spark, data_dir, resolve_output_dir(spark, output), venues, symbols
    ).trades()
    return backfilled.select(
        *SERIES_KEY, "trade_id", "archive_date", "timestamp", "side", "price", "amount"
    )


def mark_price_gap_repair(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    venues: NameFilter = None,
    symbols: NameFilter = None,
) -> DataFrame:
    """Stage missing candle closes, backfill them into a working copy of the store, and return them."""
    backfilled = _build_working_copy_repair(
        spark, data_dir, resolve_output_dir(spark, output), venues, symbols
    ).mark_prices()
    return backfilled.select(
        *SERIES_KEY, "archive_date", "timestamp", "mark_price", "index_price"
    )


def archive_audit(
    spark: SparkSession,
    data_dir: str,
    venues: NameFilter = None,
    symbols: NameFilter = None,
) -> DataFrame:
    """Reconcile stored trades against the official archives, per series and archived day."""
    scope = Scope(venues, symbols)
    official_trades = archives.official_trades(open_archives(spark, data_dir, scope))
    return audit.reconcile_trades(
        official_trades, open_feeds(spark, data_dir, scope).table("trades")
    )


def daily_consolidate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
    scope: Scope = FULL_SCOPE,
) -> DataFrame:
    """Export all stored feeds to the daily lake at ``output`` and return the lake's partition inventory."""
    lake = Lake(spark, resolve_output_dir(spark, output))
    consolidate(open_feeds(spark, data_dir, scope), lake, overwrite=overwrite)
    return lake_inventory(lake)


def _get_latest_trading_day(tables: TableProvider) -> dt.date:
    max_timestamp_df = tables.bounds("trades").agg(
        F.max("last_timestamp").alias("timestamp")
    )
    return (
        max_timestamp_df.select(utc_day("timestamp")).first()[0]
        or dt.datetime.now(dt.UTC).date()
    )


def finished_day_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    date: dt.date | None = None,
    today: dt.date | None = None,
    catch_up: bool = True,
    venues: NameFilter = None,
    symbols: NameFilter = None,
) -> DataFrame:
    """Export a completed day to the lake at ``output`` without repair, backfill earlier days, and list new partitions.

    ``date`` defaults to the latest day with published archives, and ``today`` to the day of the latest trade.
    Existing partitions are skipped, and an incomplete day is never written.
    """
    day = DayToClose(
        today or _get_latest_trading_day(open_feeds(spark, data_dir)), date
    )
    tables = open_feeds(spark, data_dir, Scope(venues, symbols))
    lake = Lake(spark, resolve_output_dir(spark, output))
    return export_finished_days(tables, lake, day, catch_up).select(
        "feed",
        *SERIES_KEY,
        "lake_date",
        "run_no",
        "row_count",
        "first_timestamp",
        "last_timestamp",
        "value_sum",
    )


def nightly_close(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lake: str | None = None,
    date: dt.date | None = None,
    today: dt.date | None = None,
    venues: NameFilter = None,
    symbols: NameFilter = None,
) -> DataFrame:
    """Repair a day in a working copy of the store under ``output``, export it to ``lake``, and list its partitions.

    ``date`` defaults to the latest day with published archives. ``today`` defaults to the day of the latest trade,
    which requires a full scan of trade timestamps on plain raw tables. If ``output`` is a compacted store, it is
    repaired in place. ``output`` also holds an archive index, so later runs parse only new files and their target day.
    """
    output = resolve_output_dir(spark, output)
    day = DayToClose(
        today or _get_latest_trading_day(_open_repair_store(spark, data_dir, output)),
        date,
    )
    index = ArchiveIndex(spark, f"{output}/archive_index")
    index.catch_up(data_dir)
    repair = _build_working_copy_repair(
        spark, data_dir, output, venues, symbols, day.dates
    )
    partitions = close_day(repair, Lake(spark, lake or f"{output}/lake"), day, index)
    return partitions.select(
        "feed",
        *SERIES_KEY,
        "lake_date",
        "row_count",
        "patched_rows",
        "first_timestamp",
        "last_timestamp",
    )


def feed_summary(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the stored row count, time range and trade id range per feed, market and venue."""
    tables = open_feeds(spark, data_dir, scope)
    return audit.feed_summary({feed: tables.table(feed) for feed in FEEDS})


def feed_silence(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Find gaps in which a feed delivered no data for longer than its timeout."""
    tables = open_feeds(spark, data_dir, scope)
    return audit.feed_silences(
        {feed: tables.table(feed) for feed in audit.FEED_TIMEOUTS_MS}
    )
