"""Backfill gaps in stored feeds from the venues' official archives.

A repair stages the missing rows in a patch directory as an audit trail, then appends them to the table. Missing rows
are always computed against the current table, so repairs are idempotent: rerunning after an interruption at any point
adds only the remaining rows. Existing rows are never modified. Only one repair per table may run at a time.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.trades import with_trade_key
from tickloom.ingest.archive_index import IDENTITY_COLUMNS, ArchiveIndex
from tickloom.ingest.archives import official_mark_prices, official_trades
from tickloom.operators.relational import (
    first_per_key,
    filter_with_pushdown,
    lookup_join,
)
from tickloom.schemas import INSTRUMENT_KEY, SERIES_KEY, TABLE_SCHEMAS
from tickloom.session import materialize
from tickloom.sources import files
from tickloom.sources.day_store import DailyFeedStore
from tickloom.sources.days import fill_null_partition_values
from tickloom.sources.scope import FULL_SCOPE, FeedFilter
from tickloom.sources.store import Store, empty_table, read_table_or_empty

_PATCH_PARTITION = ("archive_date", "symbol")
# Whether a stored day's statistics show that it may contain a key between ``low`` and ``high``.
_RANGE_OVERLAP_CONDITIONS = {
    "trades": "IF(is_text, text_ids > 0, low <= max_trade_id AND high >= min_trade_id)",
    "mark_price": "low <= last_timestamp AND high >= first_timestamp",
}


def missing_rows(
    official_df: DataFrame, stored_df: DataFrame, keys: tuple[str, ...], id_column: str
) -> DataFrame:
    """Return the rows of ``official_df`` that have no match in ``stored_df`` on ``keys`` and ``id_column``.

    Archives cover a few days while the store covers years, so stored rows are filtered to each key's official ID range
    before the shuffle, then deduplicated. ``official_df`` is read twice.
    """
    ranges_df = official_df.groupBy(*keys).agg(
        F.min(id_column).alias("_first"), F.max(id_column).alias("_last")
    )
    candidates_df = lookup_join(
        stored_df.select(*keys, id_column), ranges_df, keys
    ).filter(f"{id_column} BETWEEN _first AND _last")
    existing_keys_df = candidates_df.select(id_column, *keys).distinct()
    return official_df.join(
        existing_keys_df.hint("merge"), [id_column, *keys], "left_anti"
    )


def _with_lookup_key(df: DataFrame) -> DataFrame:
    return with_trade_key(df) if "trade_id" in df.columns else df


@dataclass(frozen=True, eq=False)
class _StoredCandidates(FeedFilter):
    """Filter for a table's stored rows that may match a row in the materialized ``official`` DataFrame."""

    table: str
    official: DataFrame

    is_whole_days = False

    def select(self, df: DataFrame) -> DataFrame:
        return filter_with_pushdown(
            _with_lookup_key(df), self.official, IDENTITY_COLUMNS[self.table][0]
        ).select(*df.columns)

    def narrow(self, day_stats_df: DataFrame) -> DataFrame:
        id_column = IDENTITY_COLUMNS[self.table][0]
        series_columns = [
            name for name in SERIES_KEY if name in IDENTITY_COLUMNS[self.table]
        ]
        ranges_df = self.official.groupBy(
            *series_columns, F.expr(f"{id_column} < 0 AS is_text")
        )
        ranges_df = ranges_df.agg(
            F.expr(f"min({id_column}) AS low"), F.expr(f"max({id_column}) AS high")
        )
        return day_stats_df.join(ranges_df, series_columns).filter(
            _RANGE_OVERLAP_CONDITIONS[self.table]
        )


@dataclass(frozen=True)
class ArchivedDay:
    """A day to repair: its archive line predicate, a filter for where its rows are usually stored, and the archive index."""

    of_lines: Column
    stored: FeedFilter
    index: ArchiveIndex


@dataclass(frozen=True)
class Repair:
    """Backfills ``store`` from ``archive_lines``, staging rows in ``{patch_root}/{table}/run={id}/{date}/{symbol}``.

    Given a ``day``, a repair adds only the rows first archived on that day and parses no other days' lines. It reads
    that day's stored rows, and reads other days only if their min/max bounds could include a row that is still unmatched.
    """

    store: Store | DailyFeedStore
    archive_lines: DataFrame
    patch_root: str

    def trades(self, day: ArchivedDay | None = None) -> DataFrame:
        """Append and return official trades whose ID is missing from their series, using each trade's first line."""
        official_df = materialize(
            first_per_key(
                official_trades(self._lines(day)),
                ["trade_id", *SERIES_KEY],
                ["line_id"],
            )
        )
        stored_df = read_table_or_empty(
            self.store, "trades", day.stored if day else FULL_SCOPE
        )
        missing_df = missing_rows(official_df, stored_df, SERIES_KEY, "trade_id")
        if day:
            missing_df = self._missing_everywhere("trades", missing_df, day)
        return self._add(
            "trades",
            missing_df.selectExpr(
                *official_df.columns, "bigint(NULL) AS trade_sequence"
            ),
            "trade_id",
        )

    def mark_prices(self, day: ArchivedDay | None = None) -> DataFrame:
        """Append and return candle closes that have no stored mark price for the same instrument and millisecond."""
        official_df = official_mark_prices(self._lines(day))
        if day:
            return self._add(
                "mark_price",
                self._missing_everywhere("mark_price", official_df, day),
                "timestamp",
            )
        missing_df = missing_rows(
            materialize(official_df),
            read_table_or_empty(self.store, "mark_price"),
            INSTRUMENT_KEY,
            "timestamp",
        )
        return self._add("mark_price", missing_df, "timestamp")

    def _lines(self, day: ArchivedDay | None) -> DataFrame:
        return self.archive_lines.filter(day.of_lines) if day else self.archive_lines

    def _missing_everywhere(
        self, table: str, official_df: DataFrame, day: ArchivedDay
    ) -> DataFrame:
        """Return the day's official rows that are neither stored on any day nor archived earlier on another day."""
        official_df = materialize(_with_lookup_key(official_df))
        join_keys = list(IDENTITY_COLUMNS[table])
        existing_keys_df = (
            _with_lookup_key(
                read_table_or_empty(
                    self.store, table, _StoredCandidates(table, official_df)
                )
            )
            .select(*join_keys)
            .distinct()
        )
        return day.index.first_recorded(table, official_df, day.of_lines).join(
            existing_keys_df, join_keys, "left_anti"
        )

    def patches(self, table: str) -> DataFrame:
        """Return the rows staged for a table by all repairs so far."""
        return self._staged(table, f"{self.patch_root}/{table}")

    def _staged(self, table: str, path: str) -> DataFrame:
        spark = self.store.spark
        schema = f"{TABLE_SCHEMAS[table]}, archive_date DATE, run STRING"
        staged_df = (
            spark.read.schema(schema).parquet(path)
            if files.exists(spark, path)
            else empty_table(spark, schema)
        )
        return fill_null_partition_values(staged_df).drop("run")

    def _add(self, table: str, missing_df: DataFrame, id_column: str) -> DataFrame:
        # Backfilled rows get decreasing seq values below all existing ones, so they never collide with a loader's
        # increasing values. Parquet statistics let the scan skip files that have no negative seq.
        min_seq = (
            self.store.bounds(table)
            .filter("min_seq < 0")
            .agg(F.min("min_seq"))
            .first()[0]
            or 0
        )
        patch_df = (
            missing_df.hint("rebalance", *_PATCH_PARTITION)
            .sortWithinPartitions(
                *_PATCH_PARTITION, F.desc("line_id"), F.desc(id_column)
            )
            .selectExpr(
                "*",
                f"{min_seq - 1} - monotonically_increasing_id() AS seq",
                "timestamp AS local_timestamp",
            )
            .drop("line_id")
        )
        run_path = f"{self.patch_root}/{table}/run={uuid.uuid4().hex}"
        files.publish(
            self.store.spark,
            run_path,
            patch_df.write.partitionBy(*_PATCH_PARTITION).parquet,
        )
        staged_df = self._staged(table, run_path)
        if files.list_children(self.store.spark, run_path):
            self.store.append(table, staged_df)
        return staged_df
