"""Long-term raw feed storage, partitioned by series and UTC day, into which the loader's batches are compacted."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.relational import union_all
from tickloom.operators.running import number_rows
from tickloom.operators.timeline import range_partition_and_sort
from tickloom.schemas import FEEDS, TABLE_SCHEMAS
from tickloom.session import run_concurrently, materialize
from tickloom.sources.days import DailyPartitions
from tickloom.sources.ingested import IngestedStore
from tickloom.sources.store import TableProvider, conform_to_schema


@dataclass(frozen=True)
class DailyFeedStore(DailyPartitions):
    """Append-only store for the raw feeds under ``root``. Only partitions that receive new rows are rewritten.

    Each partition's manifest entry also records the latest loader batch it contains. Data and progress are therefore
    committed together, and a store must be used with a single loader.
    """

    FEED_PREFIX = "raw="
    DAY = "store_date"
    MEASURES = DailyPartitions.MEASURES | {
        "ingested_rows": ("sum", "nvl2(batch, 1L, 0L)"),
        "last_batch": ("max", "batch"),
    }

    def summary(self) -> DataFrame:
        """Return the manifests of all feeds, with a ``feed`` column."""
        return union_all(
            self.marks(feed).withColumn("feed", F.lit(feed)) for feed in FEEDS
        )

    def append(self, feed: str, df: DataFrame) -> None:
        """Append ``df`` to a feed. Its ``seq`` values must not already exist in the feed."""
        self._extend(
            feed,
            conform_to_schema(df, TABLE_SCHEMAS[feed]).withColumn("batch", F.lit(None)),
        )

    def _extend(self, feed: str, df: DataFrame) -> None:
        df = conform_to_schema(df, f"{TABLE_SCHEMAS[feed]}, batch BIGINT")
        new_entries = self._described(df)
        if self.has(feed):
            incoming_entries = self._named(materialize(new_entries))
            affected_entries = self._named(self.marks(feed)).join(
                incoming_entries, "_partition", "left_semi"
            )
            df = union_all(
                [
                    conform_to_schema(
                        self._rows(feed, affected_entries), TABLE_SCHEMAS[feed]
                    ),
                    df,
                ]
            )
            new_entries = self._combined(
                union_all([affected_entries, incoming_entries])
            )
        self._commit(feed, df, new_entries)

    def _folded(self, feed: str) -> dict[str, int]:
        """Return the ID of the latest compacted loader batch for each market."""
        ingested_entries = self.marks(feed).filter("last_batch IS NOT NULL")
        return dict(ingested_entries.groupBy("mkt_type").max("last_batch").collect())

    def spent_batches(self, loader: IngestedStore) -> list[str]:
        """List loader batch directories that were compacted but not deleted because another process wrote them."""
        last_compacted = {
            f"{feed}_{market}": last_id
            for feed in FEEDS
            for market, last_id in self._folded(feed).items()
        }
        tables = (
            (loader.records(name), last_id)
            for name, last_id in sorted(last_compacted.items())
        )
        return [
            table.folder(batch_id)
            for table, last_id in tables
            for batch_id in table.batch_ids()
            if batch_id <= last_id
        ]

    def fold(self, loader: IngestedStore, seed: TableProvider) -> None:
        """Compact new loader batches into their feeds, then delete those written by this ``loader`` instance.

        Feeds missing from the store are bootstrapped from ``seed``. New records get consecutive ``seq`` values in
        message order, starting after the feed's current maximum.
        """
        run_concurrently(
            self.spark,
            *(partial(self._fold_feed, feed, loader, seed) for feed in FEEDS),
        )

    def _fold_feed(self, feed: str, loader: IngestedStore, seed: TableProvider) -> None:
        last_compacted = self._folded(feed)
        tables = loader.markets(feed)
        pending_ids = {
            market: [
                n
                for n in tables[market].batch_ids()
                if n > last_compacted.get(market, -1)
            ]
            for market in tables
        }
        input_dfs = (
            [seed.table(feed).withColumn("batch", F.lit(None))]
            if seed.has(feed) and not self.has(feed)
            else []
        )
        if any(pending_ids.values()):
            existing_seqs = union_all(
                [self.marks(feed).selectExpr("max_seq AS seq"), *input_dfs]
            )
            next_seq = existing_seqs.selectExpr("greatest(max(seq) + 1, 0)").first()[0]
            records = loader.batches(feed, pending_ids).withColumn("feed", F.lit(0))
            numbered_df = number_rows(
                *range_partition_and_sort(records, ["feed"], ["seq"]), "place"
            )
            input_dfs.append(
                materialize(numbered_df.withColumn("seq", F.col("place") + next_seq))
            )
        if input_dfs:
            self._extend(feed, union_all(input_dfs))
        for market, table in tables.items():
            table.free(set(pending_ids[market]).__contains__)
