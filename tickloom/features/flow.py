"""Order flow and trade flow over short trailing windows: the live features, computed on historical data.

Windows include their lower bound. Among rows with the same timestamp, only those up to the current row are included.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.features.quotes import (
    INSTRUMENT_ROW_COLUMNS,
    SERIES_ROW_COLUMNS,
    filter_market,
    extract_quotes,
    valid_trades,
)
from tickloom.functions.book import TOP_COLUMNS, order_flow_step
from tickloom.functions.time import SECOND_MS
from tickloom.functions.trades import signed_by_side
from tickloom.operators.asof import Feed, asof_join
from tickloom.operators.blocks import Blocks
from tickloom.operators.rolling import with_trailing_sums, with_overlap
from tickloom.operators.timeline import (
    BY_INSTRUMENT,
    BY_SERIES,
    ROW_NO_COLUMN,
    Timeline,
)
from tickloom.schemas import SPOT, SWAP
from tickloom.session import run_concurrently, materialize
from tickloom.sources.store import TableProvider

TRAILING_WIDTHS_S = (1, 2)


def _window_widths_ms(widths_s: Sequence[int]) -> dict[str, int]:
    return {f"{width}s": width * SECOND_MS for width in widths_s}


def trailing_order_flow(
    quotes: DataFrame,
    widths_s: Sequence[int] = TRAILING_WIDTHS_S,
    timeline: Timeline = BY_SERIES,
) -> DataFrame:
    """Add ``ofi_{width}s``, the trailing sum of order flow between consecutive quotes. Requires ``TOP_COLUMNS``."""
    blocks = Blocks(timeline.checked(quotes))
    overlapping = with_overlap(quotes, timeline, before=max(widths_s) * SECOND_MS)
    # Assign each step to the older quote of its pair, so that both leave the window together.
    pairs = blocks.neighbours(overlapping, TOP_COLUMNS, "next_", ahead=True)
    steps = pairs.select(
        *overlapping.columns, order_flow_step(new="next_").alias("ofi")
    )
    return with_trailing_sums(
        steps, blocks, ["ofi"], _window_widths_ms(widths_s), include_current=False
    ).drop("ofi")


def trailing_trade_flow(
    trades: DataFrame,
    widths_s: Sequence[int] = TRAILING_WIDTHS_S,
    timeline: Timeline = BY_SERIES,
) -> DataFrame:
    """Compute ``flow_{width}s``, the trailing sum of signed turnover, for each valid trade."""
    turnover = valid_trades(trades).select(
        *SERIES_ROW_COLUMNS, signed_by_side("price * amount").alias("flow")
    )
    overlapping = with_overlap(turnover, timeline, before=max(widths_s) * SECOND_MS)
    return with_trailing_sums(
        overlapping,
        Blocks(timeline.checked(trades)),
        ["flow"],
        _window_widths_ms(widths_s),
    ).drop("flow")


def pressure_features(tables: TableProvider) -> DataFrame:
    """Return the live strategy's inputs as one numbered row per swap quote.

    These are the spot and swap order book imbalances and the trailing one-second swap order flow and trade flow.
    """
    snapshots = tables.table("orderbook")
    quotes = extract_quotes(snapshots, *TOP_COLUMNS, "obi_l1")
    quotes_with_ofi, trade_flows = run_concurrently(
        tables.spark,
        lambda: materialize(
            trailing_order_flow(quotes, [1], BY_SERIES.checked(snapshots))
        ),
        lambda: trailing_trade_flow(filter_market(tables.table("trades"), SWAP), [1]),
    )
    feeds = [
        Feed("spot_obi_l1", filter_market(quotes_with_ofi, SPOT), "obi_l1"),
        Feed("swap_trade_flow_1s", trade_flows, "flow_1s"),
    ]
    swap_quotes = filter_market(quotes_with_ofi, SWAP).select(
        *INSTRUMENT_ROW_COLUMNS, "best_bid", "best_ask", "obi_l1", "ofi_1s"
    )
    return asof_join(
        swap_quotes, feeds, BY_INSTRUMENT, numbered=True, dense=True
    ).selectExpr(
        *INSTRUMENT_ROW_COLUMNS,
        ROW_NO_COLUMN,
        "best_bid",
        "best_ask",
        "obi_l1 AS swap_obi_l1",
        "spot_obi_l1",
        "ofi_1s AS swap_ob_ofi_1s",
        "swap_trade_flow_1s",
    )
