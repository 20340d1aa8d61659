"""Export stored feeds to the date-partitioned lake, in bulk or as a nightly job that repairs and finalises one day."""

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.features.quotes import with_book_metrics
from tickloom.functions.time import DAY_MS, day_start_ms, utc_day, within_day
from tickloom.functions.trades import is_valid_trade
from tickloom.ingest.archive_index import ArchiveIndex
from tickloom.ingest.repair import ArchivedDay, Repair
from tickloom.operators.relational import union_all
from tickloom.schemas import FEEDS, SERIES_KEY
from tickloom.session import run_concurrently
from tickloom.sources.lake import PARTITION_COLUMNS, PARTITION_SCHEMA, Lake
from tickloom.sources.scope import FULL_SCOPE, FeedFilter
from tickloom.sources.store import TableProvider, empty_table
from tickloom.venues import DEFAULT_DIALECT, DIALECTS, VenueDialect, build_dialect_sql

# For each feed, the column whose absolute values are summed to give a partition's control total.
CONTROL_COLUMNS = {
    "orderbook": "mid_price",
    "trades": "amount",
    "mark_price": "mark_price",
    "open_interest": "open_interest_amount",
    "funding_rate": "funding_rate",
    "liquidations": "amount",
}

_REFINEMENTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "orderbook": with_book_metrics,
    "trades": lambda df: df.filter(is_valid_trade()),
}


@dataclass(frozen=True)
class DayToClose(FeedFilter):
    """Target date for the daily close: ``requested`` if it has ended, otherwise each venue's latest published day.

    As a feed filter, it selects the rows on that date, plus all earlier rows if ``and_earlier`` is set.
    """

    today: dt.date
    requested: dt.date | None = None
    and_earlier: bool = False

    def at(self, dialect: VenueDialect) -> dt.date:
        """Return the target date for one venue."""
        if self.requested and self.requested < self.today:
            return self.requested
        return self.today - dt.timedelta(days=dialect.archive_delay_days)

    @property
    def dates(self) -> list[dt.date]:
        """The distinct target dates across all venues, in ascending order."""
        return sorted(
            {self.at(dialect) for dialect in (DEFAULT_DIALECT, *DIALECTS.values())}
        )

    @property
    def date(self) -> Column:
        """The target date for each row's venue, as a column expression."""
        return F.expr(build_dialect_sql(lambda dialect: f"DATE '{self.at(dialect)}'"))

    def select(self, df: DataFrame) -> DataFrame:
        """Filter a feed by each venue's target date. The timestamp range predicates let the scan skip other days."""
        if self.and_earlier:
            end_ms = day_start_ms(self.dates[-1]) + DAY_MS
            return df.filter(
                (F.col("timestamp") < end_ms) & (utc_day("timestamp") <= self.date)
            )
        in_target_dates = reduce(
            or_, (within_day("timestamp", date) for date in self.dates)
        )
        return df.filter(in_target_dates & (utc_day("timestamp") == self.date))


def export_feed(
    tables: TableProvider,
    lake: Lake,
    feed: str,
    part: FeedFilter = FULL_SCOPE,
    **how: bool,
) -> DataFrame:
    """Write a feed to the lake, optionally filtered by ``part``, which must select whole days.

    Adds metrics to order books and drops invalid trades. The write options in ``how`` are passed to ``Lake.write``.
    Returns the written partitions with an added ``feed`` column.
    """
    df = tables.table(feed, part)
    df = _REFINEMENTS[feed](df) if feed in _REFINEMENTS else df
    return lake.write(feed, df, **how).withColumn("feed", F.lit(feed))


def consolidate(
    tables: TableProvider, lake: Lake, part: FeedFilter = FULL_SCOPE, **how: bool
) -> DataFrame:
    """Run ``export_feed`` for every stored feed. By default, days already in the lake are skipped."""
    export_tasks = (
        partial(export_feed, tables, lake, feed, part, **how)
        for feed in FEEDS
        if tables.has(feed)
    )
    return union_all(
        [
            empty_table(lake.spark, f"feed STRING, {PARTITION_SCHEMA}"),
            *run_concurrently(lake.spark, *export_tasks),
        ]
    )


def _summarise_partitions(df: DataFrame, agg_sql: str) -> DataFrame:
    return df.groupBy("feed", *SERIES_KEY, "lake_date").agg(
        F.expr("count(*) AS row_count"),
        F.expr("min(timestamp) AS first_timestamp"),
        F.expr("max(timestamp) AS last_timestamp"),
        F.expr(agg_sql),
    )


def lake_inventory(lake: Lake) -> DataFrame:
    """Return the row count, time range and control total (``value_sum``) for each lake partition."""
    combined_df = union_all(
        lake.table(feed).selectExpr(
            f"'{feed}' AS feed",
            *SERIES_KEY,
            "lake_date",
            "timestamp",
            f"{column} AS value",
        )
        for feed, column in CONTROL_COLUMNS.items()
    )
    return _summarise_partitions(combined_df, "sum(abs(value)) AS value_sum")


def export_finished_days(
    tables: TableProvider, lake: Lake, day: DayToClose, backfill: bool
) -> DataFrame:
    """Export the target day so it is available first, then any earlier missing days if ``backfill`` is set.

    Returns the inventory of the written partitions, with ``run_no`` 1 for the target day and 2 for the backfill.
    """
    runs = [consolidate(tables, lake, day).withColumn("run_no", F.lit(1))]
    if backfill:
        runs.append(
            consolidate(tables, lake, replace(day, and_earlier=True)).withColumn(
                "run_no", F.lit(2)
            )
        )
    written_df = union_all(runs)
    dates = written_df.agg(F.collect_set("lake_date")).first()[0]
    return written_df.join(
        lake_inventory(lake).filter(F.col("lake_date").isin(dates)),
        ["feed", *PARTITION_COLUMNS],
    )


def close_day(
    repair: Repair, lake: Lake, day: DayToClose, index: ArchiveIndex
) -> DataFrame:
    """Repair and export the target day, and return a summary of its partitions with patched row counts.

    Both stages skip completed work, so an interrupted run can be resumed with the same call. Any of the day's
    partitions that were previously exported incomplete or unrepaired are overwritten.
    """
    is_target_day = F.col("archive_date").isin(day.dates) & (
        F.col("archive_date") == day.date
    )
    archived_day = ArchivedDay(is_target_day, day, index)
    run_concurrently(
        lake.spark,
        partial(repair.trades, archived_day),
        partial(repair.mark_prices, archived_day),
    )
    consolidate(repair.store, lake, day, refresh=True)

    key_columns = ["seq", "timestamp", *SERIES_KEY]
    exported_df = union_all(
        lake.table(feed, day).selectExpr(f"'{feed}' AS feed", *key_columns, "lake_date")
        for feed in FEEDS
    )
    patches_df = union_all(
        repair.patches(feed)
        .filter(is_target_day)
        .selectExpr(f"'{feed}' AS feed", *key_columns, "true AS patched")
        for feed in ("trades", "mark_price")
    )
    return _summarise_partitions(
        exported_df.join(patches_df.distinct(), [*key_columns, "feed"], "left"),
        "count(patched) AS patched_rows",
    )
