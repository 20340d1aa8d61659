"""Typed tables that the store loader populates from the message bus, one per feed and market."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.relational import union_all
from tickloom.schemas import RECORD_FIELDS, TABLE_SCHEMAS, to_ddl
from tickloom.sources import files
from tickloom.sources.batch_tables import AppendTable
from tickloom.sources.scope import FULL_SCOPE, FeedFilter
from tickloom.sources.store import ROW_BOUNDS, conform_to_schema, empty_table


@dataclass(frozen=True)
class IngestedStore:
    """The loader's tables under ``root``, also exposed as the six raw feeds with ``msg_id`` as ``seq``."""

    spark: SparkSession
    root: str

    @cached_property
    def _records(self) -> dict[str, AppendTable]:
        schemas = {
            name: f"msg_id BIGINT, {to_ddl(fields)}"
            for name, fields in RECORD_FIELDS.items()
        }
        return {
            name: AppendTable(self.spark, f"{self.root}/{name}", schema)
            for name, schema in schemas.items()
        }

    def records(self, target_table: str) -> AppendTable:
        """Return the table of accepted records for one feed and market."""
        return self._records[target_table]

    @property
    def quarantine(self) -> AppendTable:
        """The table of rejected messages, stored unchanged with the rejection reason."""
        schema = f"{TABLE_SCHEMAS['stream_messages']}, status STRING, bad_field STRING"
        return AppendTable(self.spark, f"{self.root}/quarantine", schema)

    @property
    def report(self) -> AppendTable:
        """The table of per-batch message counts by target table, exchange and status."""
        schema = (
            "target_table STRING, exchange_id STRING, status STRING, row_count BIGINT"
        )
        return AppendTable(self.spark, f"{self.root}/report", schema)

    def markets(self, feed: str) -> dict[str, AppendTable]:
        """Return a feed's tables, keyed by market type."""
        prefix = f"{feed}_"
        return {
            name.removeprefix(prefix): table
            for name, table in self._records.items()
            if name.startswith(prefix)
        }

    def has(self, name: str) -> bool:
        """Return whether the feed has a stored table for any market."""
        return any(
            files.exists(self.spark, table.root)
            for table in self.markets(name).values()
        )

    def batches(
        self, feed: str, batch_ids_by_market: Mapping[str, Iterable[int]] | None = None
    ) -> DataFrame:
        """Read the given batches of a feed (all by default), in the raw table schema plus a ``batch`` column."""
        schema = f"{TABLE_SCHEMAS[feed]}, batch BIGINT"
        empty_df = empty_table(self.spark, schema)
        market_dfs = []
        for market, table in self.markets(feed).items():
            df = (
                table.history()
                if batch_ids_by_market is None
                else table.batches(batch_ids_by_market[market])
            )
            df = df.withColumns({"seq": F.col("msg_id"), "mkt_type": F.lit(market)})
            missing_columns = {
                column: F.lit(None)
                for column in empty_df.columns
                if column not in df.columns
            }
            market_dfs.append(
                conform_to_schema(df.withColumns(missing_columns), schema)
            )
        return union_all([empty_df, *market_dfs])

    def table(self, name: str, feed_filter: FeedFilter = FULL_SCOPE) -> DataFrame:
        """Read the rows matching ``feed_filter`` from both markets of a feed."""
        return feed_filter.select(self.batches(name).drop("batch"))

    def bounds(self, name: str) -> DataFrame:
        """See ``TableProvider``."""
        return self.table(name).selectExpr(*ROW_BOUNDS)
