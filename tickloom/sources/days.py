"""Feeds stored as time-sorted Parquet files, partitioned by series and UTC day and tracked in a manifest.

Each write creates a new ``version=N`` directory, committed by Spark. Only then is the feed's manifest (``_marks``)
written: one entry per partition with its version, row count and min/max statistics. A manifest takes effect once
Spark writes its ``_SUCCESS`` marker, so an interrupted write has no visible effect, even without atomic directory
renames. Readers use the manifest for partition pruning. Only one job at a time may write to a feed.
"""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.time import utc_day
from tickloom.functions.trades import with_trade_key
from tickloom.operators.relational import (
    collect_if_small,
    build_in_predicate,
    lookup_join,
    tasks_for,
)
from tickloom.schemas import SERIES_KEY, TABLE_SCHEMAS
from tickloom.session import materialize_with_metrics, get_shuffle_partitions
from tickloom.sources import files
from tickloom.sources.scope import FULL_SCOPE, FeedFilter
from tickloom.sources.store import bloom_filter_options, conform_to_schema, empty_table

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# These columns have high cardinality, so the writer would build a dictionary for every file only to discard it.
_NO_DICTIONARY_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false"
    for name in (
        "seq",
        "timestamp",
        "local_timestamp",
        "nonce",
        "trade_id",
        "trade_key",
    )
}


def fill_null_partition_values(df: DataFrame) -> DataFrame:
    """Restore empty-string partition values, which Spark reads as null. Series keys are never null."""
    return df.fillna("", list(SERIES_KEY))


@dataclass(frozen=True)
class DailyPartitions:
    """Date-partitioned feeds under ``root``. Partitions larger than ``rows_per_file`` are split into several files."""

    spark: SparkSession
    root: str
    rows_per_file: int = 500_000

    FEED_PREFIX: ClassVar[str]
    DAY: ClassVar[str]
    # Partition statistics in the manifest: name -> (aggregate function, per-row expression).
    MEASURES: ClassVar[dict[str, tuple[str, str]]] = {
        "row_count": ("sum", "1L"),
        "checksum": ("bit_xor", "xxhash64(seq)"),
        "min_seq": ("min", "seq"),
        "max_seq": ("max", "seq"),
        "first_timestamp": ("min", "timestamp"),
        "last_timestamp": ("max", "timestamp"),
        "min_trade_id": ("min", "IF(trade_key >= 0, trade_key, NULL)"),
        "max_trade_id": ("max", "IF(trade_key >= 0, trade_key, NULL)"),
        "text_ids": ("sum", "IF(trade_key < 0, 1L, 0L)"),
    }

    @classmethod
    def is_at(cls, spark: SparkSession, root: str) -> bool:
        """Return whether ``root`` contains any feed in this layout."""
        return any(
            name.startswith(cls.FEED_PREFIX)
            for name in files.list_children(spark, root)
        )

    @property
    def partition(self) -> tuple[str, ...]:
        """The partition columns, in directory order."""
        return "exchange_id", "mkt_type", "symbol", self.DAY

    @property
    def _place_schema(self) -> str:
        return f"version BIGINT, exchange_id STRING, mkt_type STRING, symbol STRING, {self.DAY} DATE"

    def schema(self, feed: str) -> str:
        """Return a feed's read schema as a DDL string."""
        return TABLE_SCHEMAS[feed]

    def _stored_schema(self, feed: str) -> str:
        date_fields = [] if self.DAY in self.schema(feed) else [f"{self.DAY} DATE"]
        return ", ".join(
            [
                self.schema(feed),
                *date_fields,
                *(["trade_key BIGINT"] if feed == "trades" else []),
            ]
        )

    def path(self, feed: str) -> str:
        """Return the directory path of a feed."""
        return f"{self.root}/{self.FEED_PREFIX}{feed}"

    def _marks_folder(self, feed: str) -> str | None:
        root = f"{self.path(feed)}/_marks"
        paths = (
            f"{root}/version={version}"
            for version in reversed(files.list_partition_numbers(self.spark, root))
        )
        return next(
            (path for path in paths if files.exists(self.spark, f"{path}/_SUCCESS")),
            None,
        )

    def has(self, name: str) -> bool:
        """Return whether the feed has any committed partitions."""
        return self._marks_folder(name) is not None

    def marks(self, feed: str) -> DataFrame:
        """Read the feed's manifest: one row per partition, with its ``version`` and ``MEASURES`` statistics."""
        schema = ", ".join(
            [self._place_schema, *(f"{name} BIGINT" for name in self.MEASURES)]
        )
        manifest_dir = self._marks_folder(feed)
        return (
            self.spark.read.schema(schema).parquet(manifest_dir)
            if manifest_dir
            else empty_table(self.spark, schema)
        )

    def bounds(self, name: str) -> DataFrame:
        """See ``TableProvider``. Reads only the manifest."""
        return self.marks(name).select("min_seq", "last_timestamp")

    def table(self, name: str, feed_filter: FeedFilter = FULL_SCOPE) -> DataFrame:
        """Read the rows matching ``feed_filter``, with partition pruning. Empty if no partitions match."""
        if not self.has(name):
            return empty_table(self.spark, self.schema(name))
        df = self._rows(name, feed_filter.narrow(self.marks(name)))
        return conform_to_schema(
            df if feed_filter.is_whole_days else feed_filter.select(df),
            self.schema(name),
        )

    def _rows(self, feed: str, manifest: DataFrame) -> DataFrame:
        """Read the partitions listed in ``manifest``.

        Partition pruning requires literal predicates. A small set of partitions is listed individually, while a
        large set is pruned by version and date and then semi-joined with the manifest.
        """
        hash_expr = f"xxhash64(version, {', '.join(self.partition)})"
        day_expr = f"coalesce(unix_date({self.DAY}), 0)"
        partition_hashes = collect_if_small(manifest.selectExpr("version", hash_expr))
        pruning_keys = (
            manifest.selectExpr("version", day_expr).distinct().collect()
            if partition_hashes is None
            else partition_hashes
        )
        schema = f"{self._stored_schema(feed)}, version BIGINT"
        if not pruning_keys:
            return empty_table(self.spark, schema)
        versions, values = map(set, zip(*pruning_keys))
        reader = self.spark.read.schema(schema).option("basePath", self.path(feed))
        df = fill_null_partition_values(
            reader.parquet(
                *(f"{self.path(feed)}/version={version}" for version in versions)
            )
        )
        if partition_hashes is not None:
            return df.filter(build_in_predicate(hash_expr, values))
        current_versions = self._named(manifest).select("_partition", "version")
        return lookup_join(
            self._named(df.filter(build_in_predicate(day_expr, values))),
            current_versions,
            current_versions.columns,
            "left_semi",
        )

    def superseded(self, feed: str) -> DataFrame:
        """Return the ``path`` of each file that was replaced or orphaned by an interrupted write. None is read again."""
        reader = self.spark.read.format("binaryFile").schema(
            f"{files.BINARY_FILE_SCHEMA}, {self._place_schema}"
        )
        data_files = self._named(
            fill_null_partition_values(reader.load(self.path(feed)))
        )
        manifest = self._named(self.marks(feed))
        return data_files.join(manifest, ["_partition", "version"], "left_anti").select(
            "path"
        )

    def _named(self, df: DataFrame) -> DataFrame:
        """Add a ``_partition`` struct as a null-safe join key, since out-of-range timestamps have a null date."""
        return df.withColumn("_partition", F.struct(*self.partition))

    def _placed(self, df: DataFrame) -> DataFrame:
        keyed_df = (
            with_trade_key(df)
            if "trade_id" in df.columns
            else df.withColumn("trade_key", F.lit(None))
        )
        return keyed_df.withColumns(
            {
                self.DAY: utc_day("timestamp"),
                "trade_key": F.col("trade_key").cast("long"),
            }
        )

    def _combined(self, entries: DataFrame) -> DataFrame:
        agg_exprs = (
            F.expr(f"{agg_func}({name}) AS {name}")
            for name, (agg_func, _) in self.MEASURES.items()
        )
        return entries.groupBy(*self.partition).agg(*agg_exprs)

    def _described(self, df: DataFrame) -> DataFrame:
        """Compute the manifest entries for the feed rows in ``df``, without a version."""
        stat_exprs = (f"{expr} AS {name}" for name, (_, expr) in self.MEASURES.items())
        return self._combined(self._placed(df).selectExpr(*self.partition, *stat_exprs))

    def _commit(self, feed: str, df: DataFrame, new_entries: DataFrame) -> DataFrame:
        """Overwrite the partitions in ``new_entries`` with their rows in ``df``. Return the materialized entries."""
        new_entries, metrics = materialize_with_metrics(
            new_entries,
            start="min(first_timestamp)",
            stop="max(last_timestamp)",
            total="sum(row_count)",
            days="count(*)",
        )
        if metrics["start"] is None:
            return new_entries
        version = (
            max(files.list_partition_numbers(self.spark, self.path(feed)), default=-1)
            + 1
        )
        keyed_df = self._named(
            self._placed(
                df.filter(F.col("timestamp").between(metrics["start"], metrics["stop"]))
            )
        )
        row_counts = self._named(new_entries).select("_partition", "row_count")
        file_index = F.expr(
            f"pmod(xxhash64(seq), ceil(row_count / {self.rows_per_file}))"
        )
        # An explicit task count stops AQE from coalescing small partitions into one task that writes all their files.
        # It scales with the row count to keep each task's sort bounded.
        num_tasks = max(
            get_shuffle_partitions(self.spark), tasks_for(self.spark, metrics["total"])
        )
        repartitioned_df = lookup_join(
            keyed_df, row_counts, ["_partition"], table_rows=metrics["days"]
        ).repartition(num_tasks, *self.partition, file_index)
        sorted_df = conform_to_schema(
            repartitioned_df, self._stored_schema(feed)
        ).sortWithinPartitions(*self.partition, "timestamp", "seq")
        options = _NO_DICTIONARY_OPTIONS | bloom_filter_options(
            "trade_key", self.rows_per_file
        )
        writer = sorted_df.write.partitionBy(*self.partition).options(
            compression="zstd", **options
        )
        writer.parquet(f"{self.path(feed)}/version={version}")

        unchanged_entries = (
            self._named(self.marks(feed))
            .join(row_counts, "_partition", "left_anti")
            .drop("_partition")
        )
        manifest = unchanged_entries.unionByName(
            new_entries.withColumn("version", F.lit(version).cast("long"))
        )
        manifest.hint("rebalance").write.options(**_SUCCESS_MARKER_OPTIONS).parquet(
            f"{self.path(feed)}/_marks/version={version}"
        )
        return new_entries
