"""Window functions over independent blocks of a series that stay parallel even when block sizes are heavily skewed."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.operators.asof import Feed, asof_join
from tickloom.operators.relational import gathered
from tickloom.operators.running import Accumulator, last_non_null, running
from tickloom.operators.timeline import (
    POSITION_COLUMN,
    Timeline,
    range_partition_and_sort,
)
from tickloom.session import materialize

BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class Blocks:
    """Window operations partitioned by ``BLOCK_COLUMN`` and the keys of a ``checked`` timeline.

    A block normally spans minutes, in which case all methods use plain windows that share one shuffle. If the timeline
    has bursts, they fall back to the chunked operators, which cost more but split a block across many tasks.
    """

    timeline: Timeline

    @property
    def keys(self) -> tuple[str, ...]:
        """The columns that identify a block."""
        return (BLOCK_COLUMN, *self.timeline.keys)

    def gathered(self, rows: DataFrame, copies: int = 1) -> DataFrame:
        """Apply the shared shuffle by block, with bounded partition sizes. Skipped if the timeline has bursts.

        ``copies`` is the number of copies of the timeline's rows that ``rows`` contains.
        """
        return (
            rows
            if self.timeline.has_bursts
            else gathered(rows, self.keys, copies * self.timeline.row_count)
        )

    def _ordered_by(self, *order: Column | str) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*order)

    def running(
        self,
        rows: DataFrame,
        order: Sequence[Column | str],
        columns: Mapping[str, Accumulator],
        *,
        include_current: bool = True,
    ) -> DataFrame:
        """Add running aggregates ordered by ``order``, which must be unique within each block."""
        if self.timeline.has_bursts:
            sorted_df, position_timeline = range_partition_and_sort(
                rows, self.keys, order, self.timeline.even_chunk_rows
            )
            return materialize(
                running(
                    sorted_df,
                    position_timeline,
                    include_current=include_current,
                    **columns,
                ).drop(POSITION_COLUMN)
            )
        frame_end = Window.currentRow if include_current else -1
        window = self._ordered_by(*order).rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        return rows.withColumns(
            {name: acc.fold(acc.value).over(window) for name, acc in columns.items()}
        )

    def neighbours(
        self,
        rows: DataFrame,
        columns: Sequence[str],
        prefix: str,
        *,
        ahead: bool = False,
    ) -> DataFrame:
        """Add each block's time-ordered lag (lead if ``ahead``) of the non-null ``columns``, named with ``prefix``."""
        order = self.timeline.order
        if self.timeline.has_bursts:
            accumulators = {prefix + name: last_non_null(name) for name in columns}
            return self.running(
                rows,
                [*map(F.desc if ahead else F.asc, order)],
                accumulators,
                include_current=False,
            )
        window = self._ordered_by(*order)
        shift = F.lead if ahead else F.lag
        return rows.withColumns(
            {prefix + name: shift(name).over(window) for name in columns}
        )

    def sums_until(
        self, rows: DataFrame, time_col: str, offset: int, sums: Mapping[str, str]
    ) -> DataFrame:
        """Add per-block cumulative sums of SQL expressions, up to and including each row's ``time_col + offset``."""
        totals = {name: F.expr(f"sum({expr})") for name, expr in sums.items()}
        if not self.timeline.has_bursts:
            window = self._ordered_by(time_col).rangeBetween(
                Window.unboundedPreceding, offset
            )
            return rows.withColumns(
                {name: total.over(window) for name, total in totals.items()}
            )
        # Pre-aggregate by timestamp: a block's duration bounds its distinct timestamps, regardless of its row count.
        cumulative_sums = (
            rows.groupBy(*self.keys, (F.col(time_col) - offset).alias(time_col))
            .agg(*(total.alias(name) for name, total in totals.items()))
            .withColumns(
                {name: F.sum(name).over(self._ordered_by(time_col)) for name in sums}
            )
        )
        feed = Feed(
            "sums", materialize(cumulative_sums), list(sums), time=time_col, tie=None
        )
        joined = asof_join(
            rows, [feed], replace(self.timeline, keys=self.keys, time=time_col)
        )
        return materialize(joined.select(*rows.columns, "sums.*"))
