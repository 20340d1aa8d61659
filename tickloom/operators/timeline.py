"""Time ordering and chunking of tables, so that a series never has to fit in a single task."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.time import MINUTE_MS, floor_to
from tickloom.schemas import INSTRUMENT_KEY, SERIES_KEY
from tickloom.session import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

CHUNK_COLUMN = "_chunk"
POSITION_COLUMN = "_position"
ROW_NO_COLUMN = "row_no"

CHUNK_ROWS = 4_096


@dataclass(frozen=True)
class Timeline:
    """Ordering and partitioning spec for a time series table.

    Rows with equal ``keys`` form a series, ordered by the non-null integer column ``time`` and then by the tie-breaker
    ``tie``, which is optional if times are unique. Operators shuffle by key and by chunks of ``chunk_size`` time units.
    They pass state between chunks through a summary with one row per chunk, whose size scales with the time range
    rather than the row count.

    A burst is a skewed chunk that has more than ``max_chunk_rows`` rows and is over twice the size of an average task,
    so it would cause a straggler. Unless ``has_bursts`` is set, operators count rows to detect bursts. If there are
    any, they chunk by row count instead, which needs extra sorts and several times the work. The ``row_count`` measured
    during detection determines the number of tasks. None of this affects results.
    """

    keys: tuple[str, ...]
    time: str = "timestamp"
    tie: str | None = "seq"
    chunk_size: int = 5 * MINUTE_MS
    max_chunk_rows: int = 5_000_000
    has_bursts: bool | None = None
    row_count: int = 0

    @property
    def order(self) -> tuple[str, ...]:
        """The sort columns of a series."""
        return (self.time, self.tie) if self.tie else (self.time,)

    @property
    def even_chunk_rows(self) -> int:
        """The number of rows per chunk when chunking by row count."""
        return math.ceil(self.max_chunk_rows / 100)

    def chunked(self, rows: DataFrame) -> DataFrame:
        """Add the start of each row's chunk as ``CHUNK_COLUMN``."""
        return rows.withColumn(CHUNK_COLUMN, floor_to(self.time, self.chunk_size))

    def checked(self, rows: DataFrame) -> Self:
        """Return this timeline with ``has_bursts`` resolved. ``rows`` may be a superset if that is cheaper to read."""
        if self.has_bursts is not None:
            return self
        sizes = (
            self.chunked(rows)
            .groupBy(CHUNK_COLUMN, *self.keys)
            .agg(F.expr("count(*) AS _size"))
        )
        num_oversized, total_rows = sizes.selectExpr(
            f"count_if(_size > {self.max_chunk_rows})", "sum(_size)"
        ).first()
        return replace(
            self,
            has_bursts=num_oversized > 0 and self._holds_up_its_stage(sizes),
            row_count=total_rows or 0,
        )

    def seeded(
        self,
        rows: DataFrame,
        build_seeds: Callable[[DataFrame], DataFrame],
        order: Sequence[Column | str] | None = None,
    ) -> tuple[DataFrame, DataFrame, int]:
        """Return ``rows`` split into safely sized chunks, the seeds from ``build_seeds``, and the row count if known.

        The seeds must include each chunk's ``_size``, which is reused for burst detection. ``order`` overrides the
        timeline's sort order.
        """
        chunked = self.chunked(rows)
        row_count = self.row_count
        if self.has_bursts is None:
            oversized_count_sql = f"count_if(_size > {self.max_chunk_rows})"
            seeds, metrics = materialize_with_metrics(
                build_seeds(chunked), large=oversized_count_sql, total="sum(_size)"
            )
            row_count = metrics["total"] or 0
            if not (metrics["large"] and self._holds_up_its_stage(seeds)):
                return chunked, seeds.drop("_size"), row_count
        if self.has_bursts is not False:
            ordered, position_timeline = range_partition_and_sort(
                rows, self.keys, order or self.order, self.even_chunk_rows
            )
            chunked = position_timeline.chunked(ordered).drop(POSITION_COLUMN)
        return chunked, build_seeds(chunked).drop("_size"), row_count

    def _holds_up_its_stage(self, sizes: DataFrame) -> bool:
        chunk_sizes = sizes.groupBy(CHUNK_COLUMN, *self.keys).agg(
            F.expr("sum(_size) AS _size")
        )
        max_size, total_rows = chunk_sizes.selectExpr(
            "max(_size)", "sum(_size)"
        ).first()
        return max_size > 2 * total_rows / get_shuffle_partitions(sizes.sparkSession)

    def chunk_window(self) -> WindowSpec:
        """Return a window partitioned by chunk and series. The chunk comes first as the more selective sort prefix."""
        return Window.partitionBy(CHUNK_COLUMN, *self.keys)


BY_INSTRUMENT = Timeline(INSTRUMENT_KEY)
BY_SERIES = Timeline(SERIES_KEY)


def range_partition_and_sort(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    chunk_rows: int = CHUNK_ROWS,
) -> tuple[DataFrame, Timeline]:
    """Sort the rows globally and return them with a timeline that follows ``order`` within each key.

    Range partitioning adapts to the data distribution, and no chunk exceeds ``chunk_rows``. Row positions are
    materialized so that they stay consistent across readers and task retries.
    """
    with_position = rows.orderBy(*keys, *order).withColumn(
        POSITION_COLUMN, F.monotonically_increasing_id()
    )
    return materialize(with_position), Timeline(
        tuple(keys), POSITION_COLUMN, None, chunk_rows, has_bursts=False
    )
