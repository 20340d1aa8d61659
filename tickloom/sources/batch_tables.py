"""Parquet tables with exactly-once micro-batch writes.

Each batch is committed atomically as a ``batch=N`` directory. When Spark replays a batch after a restart, tables that
already have that directory skip the write and the others catch up, so all tables written by one stream stay
consistent. Each table belongs to a single stream and its checkpoint location. Data is never rewritten, and a table
only deletes directories that it wrote during the current run.
"""

import itertools
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.operators.relational import filter_with_pushdown, lookup_join, union_all
from tickloom.session import materialize
from tickloom.sources import files
from tickloom.sources.store import bloom_filter_options, conform_to_schema, empty_table

MERGE_EVERY = 16

# The largest compaction covers 65,536 batches, roughly two days of output from a live stream.
_TIERS = 5
# Directories are committed by rename, so no _SUCCESS marker is needed.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


@dataclass(frozen=True)
class AppendTable:
    """An append-only table partitioned by batch ID."""

    spark: SparkSession
    root: str
    schema: str
    _own: files.ManagedDirectories = field(
        default_factory=files.ManagedDirectories, init=False, compare=False
    )

    def folder(self, batch_id: int) -> str:
        """Return the directory path of a batch."""
        return f"{self.root}/batch={batch_id}"

    def write(
        self, rows: DataFrame, batch_id: int, options: Mapping[str, str] | None = None
    ) -> bool:
        """Write a batch idempotently. If it already exists, return False without evaluating ``rows``."""
        writer = conform_to_schema(rows, self.schema).write.options(
            **{**_WRITE_OPTIONS, **(options or {})}
        )
        return self._own.publish(self.spark, self.folder(batch_id), writer.parquet)

    def free(self, should_delete: Callable[[int], bool]) -> None:
        """Delete the batches written by this instance whose ID satisfies ``should_delete``."""
        self._own.remove(
            self.spark, lambda path: should_delete(int(path.rsplit("=", 1)[1]))
        )

    def batch_ids(self) -> list[int]:
        """Return the existing batch IDs in ascending order."""
        return files.list_partition_numbers(self.spark, self.root)

    def last_batch(self) -> int:
        """Return the latest batch ID, or -1 if there are no batches."""
        return max(self.batch_ids(), default=-1)

    def batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches, with their IDs in the ``batch`` column.

        Negative IDs are ignored. Any other missing batch raises, so lost state is not mistaken for empty state.
        """
        return self.load(
            [self.folder(batch_id) for batch_id in batch_ids if batch_id >= 0]
        )

    def history(self) -> DataFrame:
        """Read all batches, with their IDs in the ``batch`` column."""
        return self.load([self.root] if files.exists(self.spark, self.root) else [])

    def read(self) -> DataFrame:
        """Read all rows, without the ``batch`` column."""
        return self.history().drop("batch")

    def load(self, paths: list[str]) -> DataFrame:
        """Read the given table directories, including the ``batch`` column."""
        schema = f"{self.schema}, batch BIGINT"
        if not paths:
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths)
        )


class SnapshotTable(AppendTable):
    """A table in which every batch is a full snapshot. Only suitable for small tables."""

    def before(self, batch_id: int) -> DataFrame:
        """Read the snapshot preceding ``batch_id``, even when that batch is being replayed."""
        return self.batches([batch_id - 1]).drop("batch")

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self.batches([self.last_batch()]).drop("batch")


@dataclass(frozen=True)
class RevisableTable(AppendTable):
    """An append table in which a batch can retract a key's earlier rows from a given ``order`` value onward."""

    keys: tuple[str, ...]
    order: str

    @property
    def _revisions(self) -> AppendTable:
        schema = (
            empty_table(self.spark, self.schema)
            .select(*self.keys, self.order)
            .schema.toDDL()
        )
        return AppendTable(self.spark, f"{self.root}/_revisions/from", schema)

    def revise(self, cutoffs: DataFrame, batch_id: int) -> None:
        """Retract rows from earlier batches at or after each key's ``order`` value in ``cutoffs``."""
        self._revisions.write(cutoffs, batch_id)

    def read(self) -> DataFrame:
        """Read the rows that have not been retracted by a later batch."""
        if self._revisions.last_batch() < 0:
            return super().read()
        df = self.history()
        join_keys = [*self.keys, "batch"]
        later_batches = (
            Window.partitionBy(*self.keys)
            .orderBy(F.desc("batch"))
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        keys_and_revisions = union_all(
            [df.select(*join_keys).distinct(), self._revisions.history()]
        )
        cutoffs = (
            keys_and_revisions.select(
                *join_keys, F.min(self.order).over(later_batches).alias("_cut")
            )
            .filter("_cut IS NOT NULL")
            .distinct()
        )
        return (
            lookup_join(df, cutoffs, join_keys, "left")
            .filter(f"_cut IS NULL OR {self.order} < _cut")
            .select(*df.columns[:-1])
        )


def get_tier_ranges(num_batches: int) -> list[range]:
    """Return the directory numbers per ``MergedTable`` tier that together cover the first ``num_batches`` batches."""
    ends = [num_batches // MERGE_EVERY**tier for tier in range(_TIERS)]
    return [
        *(range(end - end % MERGE_EVERY, end) for end in ends[:-1]),
        range(ends[-1]),
    ]


class MergedTable:
    """A table of partial results with tiered compaction. Write cost scales with the batch size.

    Every ``MERGE_EVERY`` directories in a tier are compacted into one in the next tier by ``merge``, which must give
    the same result for any grouping of its input. Readers therefore open only a few dozen directories regardless of
    table age, and derive their paths from the batch ID alone. Compacted directories are sorted by the integer column
    ``key`` and have Bloom filters on it, so key lookups skip nearly all of their data.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        self.schema = schema
        self._key = key
        self._merge = merge
        self._tiers = [
            AppendTable(spark, f"{root}/tier={tier}", schema) for tier in range(_TIERS)
        ]

    def _write_sorted(self, tier: AppendTable, rows: DataFrame, number: int) -> None:
        tier.write(
            materialize(rows).orderBy(self._key),
            number,
            bloom_filter_options(self._key),
        )

    def write(self, rows: DataFrame, batch_id: int, searchable: bool = False) -> None:
        """Append a batch. Set ``searchable`` on large batches to sort them by key and add Bloom filters.

        Compaction inputs are retained for another ``MERGE_EVERY`` batches, for replays and slow readers.
        """
        if searchable:
            self._write_sorted(self._tiers[0], rows, batch_id)
        else:
            self._tiers[0].write(rows, batch_id)
        num_written = batch_id + 1
        for source_tier, target_tier in itertools.pairwise(self._tiers):
            if num_written % MERGE_EVERY:
                break
            merged_df = self._merge(
                source_tier.batches(range(num_written - MERGE_EVERY, num_written)).drop(
                    "batch"
                )
            )
            num_written //= MERGE_EVERY
            self._write_sorted(target_tier, merged_df, num_written - 1)
        for tier, retained_range in zip(
            self._tiers, get_tier_ranges(max(batch_id - MERGE_EVERY, 0))
        ):
            tier.free(
                lambda number, min_retained=retained_range.start: number < min_retained
            )

    def _load(self, tier_ranges: Sequence[range]) -> DataFrame:
        paths = [
            tier.folder(number)
            for tier, tier_range in zip(self._tiers, tier_ranges)
            for number in tier_range
        ]
        spark = self._tiers[0].spark
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_table(spark, self.schema)
        )

    def before(self, batch_id: int) -> DataFrame:
        """Read the partial results preceding ``batch_id``, even when that batch is being replayed."""
        return self._load(get_tier_ranges(batch_id))

    def search(self, keys_df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Look up partial results for the keys in ``keys_df``, limited to batches before ``batch_id`` if given."""
        df = self.partials() if batch_id is None else self.before(batch_id)
        return df if batch_id == 0 else filter_with_pushdown(df, keys_df, self._key)

    def partials(self) -> DataFrame:
        """Read all partial results without relying on the latest batch's compactions, which may be incomplete."""
        last_batch_id = self._tiers[0].last_batch()
        uncompacted_range, *compacted_ranges = get_tier_ranges(max(last_batch_id, 0))
        return self._load(
            [range(uncompacted_range.start, last_batch_id + 1), *compacted_ranges]
        )

    def read(self) -> DataFrame:
        """Read the full table by merging all partial results."""
        return self._merge(self.partials())
