"""Single entry point for reading market data from any supported storage layout."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickloom.schemas import RECORD_FIELDS
from tickloom.sources import files
from tickloom.sources.day_store import DailyFeedStore
from tickloom.sources.ingested import IngestedStore
from tickloom.sources.lake import Lake
from tickloom.sources.scope import FULL_SCOPE, FeedFilter, Scope
from tickloom.sources.store import Store, TableProvider


@dataclass(frozen=True)
class ScopedFeeds:
    """A view of ``tables`` filtered to ``scope``."""

    spark: SparkSession
    tables: TableProvider
    scope: Scope

    def has(self, name: str) -> bool:
        """Return whether the underlying table exists."""
        return self.tables.has(name)

    def table(self, name: str, feed_filter: FeedFilter = FULL_SCOPE) -> DataFrame:
        """Read the feed's rows that are in scope and match ``feed_filter``."""
        if feed_filter == FULL_SCOPE:
            return self.tables.table(name, self.scope)
        return self.scope.select(self.tables.table(name, feed_filter))

    def bounds(self, name: str) -> DataFrame:
        """Return the bounds of the whole feed, ignoring the scope."""
        return self.tables.bounds(name)


def open_feeds(
    spark: SparkSession, root: str, scope: Scope = FULL_SCOPE
) -> TableProvider:
    """Open the feeds at ``root``, detecting the layout: daily lake, compacted store, loader output or raw tables."""
    for layout in (Lake, DailyFeedStore):
        if layout.is_at(spark, root):
            return ScopedFeeds(spark, layout(spark, root), scope)
    is_loader_output = not RECORD_FIELDS.keys().isdisjoint(
        files.list_children(spark, root)
    )
    return ScopedFeeds(
        spark,
        Store(
            spark, root, base=IngestedStore(spark, root) if is_loader_output else None
        ),
        scope,
    )
