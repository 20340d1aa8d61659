"""Running aggregates over the full history of a series."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.relational import gathered
from tickloom.operators.timeline import CHUNK_COLUMN, ROW_NO_COLUMN, Timeline


@dataclass(frozen=True)
class Accumulator:
    """An aggregate of the SQL expression ``value`` that can resume from a partial result. Nulls are always ignored."""

    value: str
    over_ordered_rows: str
    over_any_rows: str

    def fold(self, column: str) -> Column:
        """Return the aggregate of ``column`` for use over an ordered window."""
        return F.expr(self.over_ordered_rows.format(value=column))

    def summarise(self, column: str, order: Sequence[str]) -> Column:
        """Return the equivalent aggregate for unordered rows.

        Spark can use hash aggregation when ordering by a single time column, but a struct forces sort aggregation.
        """
        sort_key = (
            f"struct({', '.join(order)})"
            if len(order) > 1
            else f"coalesce({order[0]}, {-(2**63)}L)"
        )
        return F.expr(self.over_any_rows.format(value=column, position=sort_key))


def total(value: str) -> Accumulator:
    """Return an accumulator for the running sum."""
    return Accumulator(value, "sum({value})", "sum({value})")


def lowest(value: str) -> Accumulator:
    """Return an accumulator for the running minimum."""
    return Accumulator(value, "min({value})", "min({value})")


def highest(value: str) -> Accumulator:
    """Return an accumulator for the running maximum (a logical OR for booleans)."""
    return Accumulator(value, "max({value})", "max({value})")


def last_non_null(value: str) -> Accumulator:
    """Return an accumulator for the latest non-null value (forward fill)."""
    return Accumulator(
        value,
        "last({value}, true)",
        "max_by({value}, IF({value} IS NULL, NULL, {position}))",
    )


def first_non_null(value: str) -> Accumulator:
    """Return an accumulator for the first non-null value."""
    return Accumulator(
        value,
        "first({value}, true)",
        "min_by({value}, IF({value} IS NULL, NULL, {position}))",
    )


def running(
    rows: DataFrame,
    timeline: Timeline,
    *,
    include_current: bool = True,
    **columns: Accumulator,
) -> DataFrame:
    """Add one column per accumulator, aggregating all preceding rows of the series and, by default, the current row.

    Each chunk is first aggregated to one row. A running aggregate over those rows gives each chunk a seed row with the
    state of all earlier chunks, so chunks can be processed independently. ``rows`` is read twice and shuffled once.
    """
    window_aggs = {name: acc.fold(name) for name, acc in columns.items()}
    chunk_aggs = [
        acc.summarise(name, timeline.order).alias(name) for name, acc in columns.items()
    ]
    preceding_chunks = (
        Window.partitionBy(*timeline.keys)
        .orderBy(CHUNK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def build_seeds(chunked: DataFrame) -> DataFrame:
        summaries = chunked.groupBy(CHUNK_COLUMN, *timeline.keys).agg(
            F.expr("count(*) AS _size"), *chunk_aggs
        )
        return summaries.withColumns(
            {name: agg.over(preceding_chunks) for name, agg in window_aggs.items()}
        )

    with_values = rows.withColumns(
        {name: F.expr(acc.value) for name, acc in columns.items()}
    )
    chunked, seeds, row_count = timeline.seeded(with_values, build_seeds)

    # Seed rows have a null time, so they sort first in their chunk and can be filtered out afterwards.
    frame_end = Window.currentRow if include_current else -1
    running_window = (
        timeline.chunk_window()
        .orderBy(*timeline.order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    return (
        gathered(
            chunked.unionByName(seeds, allowMissingColumns=True),
            [CHUNK_COLUMN, *timeline.keys],
            row_count,
        )
        .withColumns(
            {name: agg.over(running_window) for name, agg in window_aggs.items()}
        )
        .filter(f"{timeline.time} IS NOT NULL")
        .drop(CHUNK_COLUMN)
    )


def number_rows(
    rows: DataFrame,
    timeline: Timeline,
    output_col: str = ROW_NO_COLUMN,
    **columns: Accumulator,
) -> DataFrame:
    """Add a zero-based row number per series in time order, computing any extra accumulators in the same pass."""
    numbered = running(rows, timeline, **{output_col: total("1L")}, **columns)
    return numbered.withColumn(output_col, F.expr(f"{output_col} - 1"))
