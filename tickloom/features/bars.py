"""Time bars per series. Bars are right-closed and labelled by ``bar_end``; empty bars produce no row."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.features.quotes import valid_trades
from tickloom.functions.book import TOP_COLUMNS, order_flow_step
from tickloom.functions.time import SECOND_MS, bar_end
from tickloom.functions.trades import signed_by_side
from tickloom.operators.asof import Feed
from tickloom.operators.blocks import BLOCK_COLUMN, Blocks
from tickloom.operators.relational import gathered
from tickloom.operators.timeline import BY_SERIES, Timeline
from tickloom.schemas import SERIES_KEY

BAR_WIDTHS_S = (1, 2, 10, 30, 60, 120)
FLOW_COLUMNS = ("signed_turnover", "signed_amount", "turnover", "trade_count")

_MAX_WIDTHS_WITHOUT_PREAGGREGATION = 2
_WIDTH_MS = f"width_s * {SECOND_MS}L"


def _sum_by_bar(
    df: DataFrame, bar_end_expr: Column, columns: Sequence[str], *keys: str
) -> DataFrame:
    sums = (F.expr(f"sum({name}) AS {name}") for name in columns)
    return df.groupBy(*keys, bar_end_expr.alias("bar_end")).agg(*sums)


def _block_end(widths_s: Sequence[int]) -> Column:
    return bar_end("timestamp", math.lcm(*widths_s, 60) * SECOND_MS)


def _preaggregate(
    df: DataFrame, widths_s: Sequence[int], columns: Sequence[str], *keys: str
) -> DataFrame:
    """Sum ``columns`` into bars at the GCD of the widths. Skipped for up to two widths, where it does not pay off."""
    if len(widths_s) <= _MAX_WIDTHS_WITHOUT_PREAGGREGATION:
        return df
    base_bars = _sum_by_bar(
        df, bar_end("timestamp", math.gcd(*widths_s) * SECOND_MS), columns, *keys
    )
    return base_bars.withColumnRenamed("bar_end", "timestamp")


def _explode_widths(df: DataFrame, widths_s: Sequence[int]) -> DataFrame:
    return df.selectExpr(
        "*", f"explode(array({', '.join(map(str, widths_s))})) AS width_s"
    )


def _with_trade_flow_terms(trades: DataFrame) -> DataFrame:
    terms = [
        signed_by_side("price * amount"),
        signed_by_side("amount"),
        F.expr("price * amount"),
        F.lit(1),
    ]
    return valid_trades(trades).withColumns(dict(zip(FLOW_COLUMNS, terms)))


def trade_flow(trades: DataFrame, width_s: int) -> DataFrame:
    """Aggregate ``FLOW_COLUMNS`` over valid trades in bars of one width. Supports streaming DataFrames."""
    return _sum_by_bar(
        _with_trade_flow_terms(trades),
        bar_end("timestamp", width_s * SECOND_MS),
        FLOW_COLUMNS,
        *SERIES_KEY,
    )


def trade_flow_bars(
    trades: DataFrame, widths_s: Sequence[int] = BAR_WIDTHS_S
) -> DataFrame:
    """Compute ``trade_flow`` at several widths in one pass over the trades.

    The pre-aggregated bars (or raw trades, for few widths) are partitioned into time blocks that no bar crosses. This
    shuffles them once rather than once per width, and keeps adjacent bars in the same task.
    """
    keys = (BLOCK_COLUMN, *SERIES_KEY)
    terms = _preaggregate(
        _with_trade_flow_terms(trades), widths_s, FLOW_COLUMNS, *SERIES_KEY
    ).withColumn(BLOCK_COLUMN, _block_end(widths_s))
    if len(widths_s) > _MAX_WIDTHS_WITHOUT_PREAGGREGATION:
        terms = gathered(terms, keys, trades.count())
    else:
        terms = Blocks(BY_SERIES.checked(trades)).gathered(terms)
    exploded = _explode_widths(terms, widths_s)
    return _sum_by_bar(
        exploded, bar_end("timestamp", _WIDTH_MS), FLOW_COLUMNS, *keys, "width_s"
    ).drop(BLOCK_COLUMN)


def with_order_flow_steps(
    quotes: DataFrame,
    widths_s: Sequence[int] = BAR_WIDTHS_S,
    timeline: Timeline = BY_SERIES,
) -> DataFrame:
    """Add the order flow ``step`` from the quote at ``previous_timestamp``, and a ``repriced`` flag for price changes.

    Quotes are compared only within time blocks. The block length is the LCM of the widths and one minute, so no bar
    crosses a block boundary. The first quote in a block has no step and is flagged as repriced.
    """
    quotes_with_block = quotes.withColumn(BLOCK_COLUMN, _block_end(widths_s))
    repriced = F.expr(
        "NOT (best_bid <=> previous_best_bid AND best_ask <=> previous_best_ask)"
    )
    blocks = Blocks(timeline.checked(quotes))
    return (
        blocks.neighbours(
            blocks.gathered(quotes_with_block), ["timestamp", *TOP_COLUMNS], "previous_"
        )
        .withColumns({"step": order_flow_step(old="previous_"), "repriced": repriced})
        .drop(*(f"previous_{name}" for name in TOP_COLUMNS))
    )


def order_flow_bars(
    steps: DataFrame, widths_s: Sequence[int] = BAR_WIDTHS_S
) -> DataFrame:
    """Compute the order flow imbalance (``ofi``) and ``quote_count`` per bar.

    ``steps`` must come from ``with_order_flow_steps`` with the same widths. Steps that cross a bar boundary are
    excluded, so each width needs its own sum before bars can be rolled up.
    """
    terms = {"quote_count": F.lit(1)}
    for width in widths_s:
        same_bar = bar_end("previous_timestamp", width * SECOND_MS) == bar_end(
            "timestamp", width * SECOND_MS
        )
        terms[f"ofi_{width}"] = F.when(same_bar, F.col("step")).otherwise(0.0)
    ofi_for_width = F.expr(
        f"CASE width_s {' '.join(f'WHEN {width} THEN ofi_{width}' for width in widths_s)} END"
    )
    # Grouping by block as well lets Spark reuse the shuffle that ordered the quotes.
    preaggregated = _preaggregate(
        steps.withColumns(terms), widths_s, list(terms), BLOCK_COLUMN, *SERIES_KEY
    )
    exploded = _explode_widths(preaggregated, widths_s).withColumn("ofi", ofi_for_width)
    return _sum_by_bar(
        exploded,
        bar_end("timestamp", _WIDTH_MS),
        ["ofi", "quote_count"],
        BLOCK_COLUMN,
        *SERIES_KEY,
        "width_s",
    ).drop(BLOCK_COLUMN)


def last_price_bars(quotes: DataFrame, width_s: int = 1) -> DataFrame:
    """Compute ``last_mid`` (by event time, not arrival) and ``quote_count`` per bar. Supports streaming DataFrames."""
    return (
        quotes.groupBy(
            bar_end("timestamp", width_s * SECOND_MS).alias("bar_end"), *SERIES_KEY
        )
        .agg(
            F.expr("max_by(mid_price, struct(timestamp, seq)) AS last_mid"),
            F.expr("count(*) AS quote_count"),
        )
        .select(*SERIES_KEY, "bar_end", "last_mid", "quote_count")
    )


def bar_feed(
    name: str, bars: DataFrame, columns: str | Sequence[str], widths_s: Sequence[int]
) -> Feed:
    """Build an as-of feed that exposes the latest completed bar of each width as ``{name}_{width}``."""
    return Feed(
        name,
        bars,
        columns,
        time="bar_end",
        tie=None,
        split_by="width_s",
        variants=widths_s,
    )
