"""Raw table storage. Each table is a ``{name}.parquet`` file or directory, always read with an explicit schema."""

from dataclasses import dataclass
from functools import cache
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.operators.relational import union_all
from tickloom.schemas import TABLE_SCHEMAS
from tickloom.sources import files
from tickloom.sources.scope import FULL_SCOPE, FeedFilter

ROW_BOUNDS = ("seq AS min_seq", "timestamp AS last_timestamp")

# Bloom filter size limits, as log2 of the size in bytes.
_SMALLEST_FILTER, _LARGEST_FILTER = 11, 23
_BLOOM_FILTER_BYTES_PER_ROW = 4


class TableProvider(Protocol):
    """Interface for reading the tables in ``schemas.TABLE_SCHEMAS`` by name."""

    spark: SparkSession

    def has(self, name: str) -> bool:
        """Return whether any data has been stored under ``name``."""

    def table(self, name: str, feed_filter: FeedFilter = FULL_SCOPE) -> DataFrame:
        """Read the full table, or the feed rows that match ``feed_filter``."""

    def bounds(self, name: str) -> DataFrame:
        """Return the fewest readily available rows giving the feed's min ``min_seq`` and max ``last_timestamp``."""


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return (
        spark.range(0)
        .selectExpr(f"inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>))")
        .limit(0)
    )


@cache
def _build_cast_exprs(schema: str) -> list[str]:
    return [
        f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in StructType.fromDDL(schema)
    ]


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select only the columns of ``schema``, in order, and cast them to its types."""
    return df.selectExpr(*_build_cast_exprs(schema))


def bloom_filter_options(column: str, max_rows: int | None = None) -> dict[str, str]:
    """Return Parquet options for Bloom filters on ``column`` that stay selective for lookups of 1,000 values at once.

    The writer populates a candidate filter of every size and keeps the smallest that fits. Passing an approximate
    ``max_rows`` per file lets it skip the larger candidates, which are the slowest to populate.
    """
    required_log2_bytes = (
        _LARGEST_FILTER
        if max_rows is None
        else (max_rows * _BLOOM_FILTER_BYTES_PER_ROW).bit_length()
    )
    max_log2_bytes = min(
        max(required_log2_bytes, _SMALLEST_FILTER + 2), _LARGEST_FILTER
    )
    base_options = {f"enabled#{column}": "true", f"fpp#{column}": "1e-5"}
    adaptive_options = {
        "adaptive.enabled": "true",
        "max.bytes": str(2**max_log2_bytes),
        f"candidates.number#{column}": str(max_log2_bytes - _SMALLEST_FILTER + 1),
    }
    return {
        f"parquet.bloom.filter.{name}": value
        for name, value in (base_options | adaptive_options).items()
    }


def read_stream(
    spark: SparkSession, path: str, schema: str, **options: str | int
) -> DataFrame:
    """Stream the Parquet files at ``path``, oldest first, including those in ``batch=N`` partitions."""
    reader = spark.readStream.schema(f"{schema}, batch BIGINT").options(**options)
    return reader.parquet(
        files.to_exact_glob(path) if files.is_file(spark, path) else path
    ).drop("batch")


@dataclass(frozen=True)
class Store:
    """Raw tables under ``root``.

    With a ``base``, the store acts as an overlay: reads return the base's rows plus its own, and appends go only to the
    overlay. This lets repairs run against read-only data of any size without copying it.
    """

    spark: SparkSession
    root: str
    base: TableProvider | None = None

    def path(self, name: str) -> str:
        """Return the table's path under this store's root."""
        return f"{self.root}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether the table exists in this store or its base."""
        return files.exists(self.spark, self.path(name)) or self._inherits(name)

    def _inherits(self, name: str) -> bool:
        return self.base is not None and self.base.has(name)

    def _own_rows(self, name: str) -> DataFrame:
        return (
            self.spark.read.schema(TABLE_SCHEMAS[name])
            .parquet(self.path(name))
            .drop("batch")
        )

    def table(self, name: str, feed_filter: FeedFilter = FULL_SCOPE) -> DataFrame:
        """Read the full table, or the feed rows that match ``feed_filter``. The table must exist."""
        if not self._inherits(name):
            return feed_filter.select(self._own_rows(name))
        base_df = self.base.table(name, feed_filter)
        has_overlay = files.exists(self.spark, self.path(name))
        return (
            feed_filter.select(union_all([base_df, self._own_rows(name)]))
            if has_overlay
            else base_df
        )

    def bounds(self, name: str) -> DataFrame:
        """See ``TableProvider.bounds``."""
        own_bounds = read_table_or_empty(Store(self.spark, self.root), name).selectExpr(
            *ROW_BOUNDS
        )
        return (
            own_bounds.union(self.base.bounds(name))
            if self._inherits(name)
            else own_bounds
        )

    def stream(
        self, name: str, max_files_per_batch: int | None = None, **options: str
    ) -> DataFrame:
        """Read the table as a stream, excluding rows from the base."""
        rate_limit = (
            {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
        )
        return read_stream(
            self.spark, self.path(name), TABLE_SCHEMAS[name], **rate_limit, **options
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to the table, dropping columns that are not in the table's schema."""
        conform_to_schema(df, TABLE_SCHEMAS[name]).write.mode("append").parquet(
            self.path(name)
        )

    def append_new(self, name: str, df: DataFrame, key: str) -> None:
        """Append only the rows whose ``key`` is not already in the table, so reruns are idempotent."""
        self.append(
            name, df.join(read_table_or_empty(self, name).select(key), key, "left_anti")
        )


def read_table_or_empty(
    tables: TableProvider, name: str, feed_filter: FeedFilter = FULL_SCOPE
) -> DataFrame:
    """Read the table, or return an empty DataFrame if it has not been written yet."""
    return (
        tables.table(name, feed_filter)
        if tables.has(name)
        else empty_table(tables.spark, TABLE_SCHEMAS[name])
    )
