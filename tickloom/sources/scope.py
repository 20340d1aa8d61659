"""Data filters: by instrument, date or account for a job, or by time or trade ID range within one series."""

import datetime as dt
from abc import ABC, abstractmethod
from collections.abc import Collection
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.time import utc_day, within_day
from tickloom.functions.trades import with_trade_key
from tickloom.operators.relational import lookup_join, top_k
from tickloom.schemas import SERIES_KEY


class FeedFilter(ABC):
    """Base class for feed filters. For feeds stored by series and day, it also prunes days using their statistics.

    ``is_whole_days`` means the filter matches either all or none of a series' rows on each day. It defaults to true.
    """

    is_whole_days = True

    @abstractmethod
    def select(self, df: DataFrame) -> DataFrame:
        """Return the rows that match this filter."""

    def narrow(self, daily_stats: DataFrame) -> DataFrame:
        """Filter ``daily_stats`` to the days that may contain matching rows."""
        return self.select(
            daily_stats.withColumn("timestamp", F.col("first_timestamp"))
        )


@dataclass(frozen=True)
class Scope(FeedFilter):
    """Filter by ``venues`` and ``symbols``, and by one UTC ``date`` or else each series' last ``days`` non-empty days.

    Unset fields apply no filter. All filters except ``days`` are simple predicates that are pushed down to the scan.
    """

    venues: Collection[str] | None = None
    symbols: Collection[str] | None = None
    date: dt.date | None = None
    days: int = 0

    def instruments(self, df: DataFrame) -> DataFrame:
        """Filter to the selected venues and symbols."""
        for column, allowed_values in (
            ("exchange_id", self.venues),
            ("symbol", self.symbols),
        ):
            df = (
                df
                if allowed_values is None
                else df.filter(F.col(column).isin(*allowed_values))
            )
        return df

    def select(self, df: DataFrame) -> DataFrame:
        """Return the feed rows within this scope."""
        df = self.instruments(df)
        if self.date:
            return df.filter(within_day("timestamp", self.date))
        if self.days:
            dated_df = df.withColumn("_day", utc_day("timestamp"))
            day_key = [*SERIES_KEY, "_day"]
            latest_days = top_k(
                dated_df.select(*day_key).distinct(),
                SERIES_KEY,
                [F.desc("_day")],
                self.days,
                "_age",
            )
            return lookup_join(dated_df, latest_days, day_key, "left_semi").select(
                *df.columns
            )
        return df


FULL_SCOPE = Scope()

AccountIds = Collection[int] | None


def filter_by_accounts(df: DataFrame, account_ids: AccountIds) -> DataFrame:
    """Return the full history of ``account_ids``, or of all accounts if None. The filter is pushed down to the scan."""
    return (
        df if account_ids is None else df.filter(F.col("account_id").isin(*account_ids))
    )


@dataclass(frozen=True)
class SeriesSlice(FeedFilter):
    """A ``start`` to ``end`` range of one series, by ``time`` (end exclusive) or numeric trade ``id`` (inclusive)."""

    exchange_id: str
    symbol: str
    mkt_type: str
    kind: Literal["time", "id"]
    start: int
    end: int

    is_whole_days = False

    def __post_init__(self):
        if self.kind not in ("time", "id"):
            raise ValueError(f"a slice goes by time or by id, not by {self.kind}")

    def _overlapping(
        self, df: DataFrame, min_column: str, max_column: str
    ) -> DataFrame:
        for column in SERIES_KEY:
            df = df.filter(F.col(column) == getattr(self, column))
        if self.kind == "id":
            return df.filter(
                f"{max_column} >= {max(self.start, 0)} AND {min_column} <= {self.end}"
            )
        return df.filter(f"{max_column} >= {self.start} AND {min_column} < {self.end}")

    def select(self, df: DataFrame) -> DataFrame:
        """Return the matching feed rows unchanged. Non-numeric trade IDs never match an ID range."""
        if self.kind == "id":
            return self._overlapping(
                with_trade_key(df), "trade_key", "trade_key"
            ).select(*df.columns)
        return self._overlapping(df, "timestamp", "timestamp")

    def narrow(self, daily_stats: DataFrame) -> DataFrame:
        """Filter ``daily_stats`` to the days of this series whose bounds overlap the range."""
        bounds = (
            ("min_trade_id", "max_trade_id")
            if self.kind == "id"
            else ("first_timestamp", "last_timestamp")
        )
        return self._overlapping(daily_stats, *bounds)
