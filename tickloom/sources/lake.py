"""Daily data lake for research: feeds partitioned by series and UTC day, with precomputed order book metrics."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickloom.functions.book import TOP_COLUMNS
from tickloom.operators.running import number_rows
from tickloom.operators.timeline import BY_SERIES
from tickloom.schemas import TABLE_SCHEMAS
from tickloom.sources.days import DailyPartitions
from tickloom.sources.scope import FeedFilter, Scope

PARTITION_COLUMNS = ("exchange_id", "mkt_type", "symbol", "lake_date")
PARTITION_SCHEMA = "exchange_id STRING, mkt_type STRING, symbol STRING, lake_date DATE"
BOOK_METRICS = (
    "micro_price",
    "spread",
    "mid_price",
    "sim_buy_price_avg",
    "buy_impact_bps",
    *TOP_COLUMNS,
)


@dataclass(frozen=True)
class Lake(DailyPartitions):
    """The lake under ``root``. Reads cover one ``date``, each series' last ``days`` days, or all dates by default."""

    days: int = 0
    date: dt.date | None = None

    FEED_PREFIX = "feed="
    DAY = "lake_date"

    def schema(self, feed: str) -> str:
        """Return the raw table schema plus the lake's derived columns."""
        metric_fields = (
            [f"{name} DOUBLE" for name in BOOK_METRICS] if feed == "orderbook" else []
        )
        return ", ".join([TABLE_SCHEMAS[feed], *metric_fields, "lake_date DATE"])

    def partitions(self, feed: str) -> DataFrame:
        """Return the series and date of each existing partition."""
        return self.marks(feed).select(*PARTITION_COLUMNS)

    def table(self, name: str, feed_filter: FeedFilter | None = None) -> DataFrame:
        """Read a feed using ``feed_filter`` if given, otherwise the configured ``date`` or ``days``."""
        return super().table(name, feed_filter or Scope(date=self.date, days=self.days))

    def numbered(self, feed: str) -> DataFrame:
        """Read the configured days of a feed and add ``row_no``, a zero-based row number per series in time order."""
        return number_rows(self.table(feed), BY_SERIES)

    def write(
        self,
        feed: str,
        rows: DataFrame,
        *,
        overwrite: bool = False,
        refresh: bool = False,
    ) -> DataFrame:
        """Atomically write the partitions in ``rows`` and return those that were written.

        Existing partitions are skipped by default. ``overwrite`` always replaces them, and ``refresh`` replaces them
        if their row count or checksum differs. The check uses only the manifest and opens no data files in the lake.
        """
        new_entries = self._described(rows)
        if not overwrite:
            join_keys = (
                ["_partition", "row_count", "checksum"] if refresh else ["_partition"]
            )
            new_entries = (
                self._named(new_entries)
                .join(self._named(self.marks(feed)), join_keys, "left_anti")
                .drop("_partition")
            )
        return self._commit(feed, rows, new_entries).select(*PARTITION_COLUMNS)
