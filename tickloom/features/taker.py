"""Main feature set: returns, volatility, trade flow, order flow and order book state for each swap quote."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.features.bars import (
    bar_feed,
    order_flow_bars,
    trade_flow_bars,
    with_order_flow_steps,
)
from tickloom.features.quotes import (
    INSTRUMENT_ROW_COLUMNS,
    filter_market,
    extract_quotes,
)
from tickloom.features.volatility import (
    HORIZONS_MIN,
    past_price_feed,
    return_columns,
    volatility_feed,
)
from tickloom.functions.book import EPSILON, TOP_COLUMNS
from tickloom.operators.asof import Feed, asof_join
from tickloom.operators.timeline import BY_INSTRUMENT, BY_SERIES
from tickloom.schemas import SPOT, SWAP
from tickloom.session import run_concurrently, materialize
from tickloom.sources.store import TableProvider

FLOW_WIDTHS_S = (10, 30, 60, 120)


def taker_features(
    tables: TableProvider,
    minutes: Sequence[int] = HORIZONS_MIN,
    widths_s: Sequence[int] = FLOW_WIDTHS_S,
) -> DataFrame:
    """Build one feature row per swap quote, using only closed bars. Features are null until there is enough history.

    All other feeds, bars and lagged prices are attached in a single as-of join. Most snapshots change only volumes,
    so they can be excluded from the lagged price feed.
    """
    orderbook_df = tables.table("orderbook")
    quotes_df = extract_quotes(
        orderbook_df, *TOP_COLUMNS, "mid_price", "micro_price", "obi_l1", "obi_l5"
    )
    order_flow_df, trade_bars_df = run_concurrently(
        tables.spark,
        lambda: materialize(
            with_order_flow_steps(
                quotes_df, widths_s, BY_SERIES.checked(orderbook_df)
            ).drop("bid_volume", "ask_volume")
        ),
        lambda: trade_flow_bars(filter_market(tables.table("trades"), SWAP), widths_s),
    )
    swap_df = filter_market(order_flow_df, SWAP)
    feeds = [
        Feed(
            "spot",
            filter_market(order_flow_df, SPOT),
            ["mid_price", "obi_l1", "obi_l5"],
        ),
        Feed("mark", tables.table("mark_price"), ["mark_price"]),
        Feed("interest", tables.table("open_interest"), ["open_interest_amount"]),
        bar_feed(
            "trades",
            trade_bars_df,
            ["signed_turnover", "turnover", "trade_count"],
            widths_s,
        ),
        bar_feed("ofi", order_flow_bars(swap_df, widths_s), "ofi", widths_s),
        past_price_feed(swap_df.filter("repriced"), minutes),
        volatility_feed(swap_df, minutes),
    ]
    short_s, long_s = min(widths_s), max(widths_s)
    base_df = swap_df.select(
        *INSTRUMENT_ROW_COLUMNS,
        "best_bid",
        "best_ask",
        "mid_price",
        "micro_price",
        "obi_l1",
        "obi_l5",
    )
    return asof_join(base_df, feeds, BY_INSTRUMENT, dense=True).selectExpr(
        *INSTRUMENT_ROW_COLUMNS,
        "volatility.*",
        *return_columns(minutes),
        *(
            f"trades_{width}.signed_turnover AS swap_trade_flow_{width}s"
            for width in widths_s
        ),
        *(
            f"trades_{width}.turnover AS swap_trade_turnover_{width}s"
            for width in widths_s
        ),
        *(
            f"trades_{width}.trade_count AS swap_trade_count_{width}s"
            for width in widths_s
        ),
        f"""(trades_{short_s}.trade_count / {short_s}) / (trades_{long_s}.trade_count / {long_s} + {EPSILON}D)
            AS trade_count_acceleration""",
        *(f"ofi_{width} AS swap_ob_ofi_{width}s" for width in widths_s),
        "obi_l1 AS swap_obi_l1",
        "obi_l5 AS swap_obi_l5",
        "spot.obi_l1 AS spot_obi_l1",
        "spot.obi_l5 AS spot_obi_l5",
        "mark.mark_price",
        "interest.open_interest_amount",
        "micro_price AS micro_price_swap",
        "mid_price AS mid_price_swap",
        "spot.mid_price AS mid_price_spot",
        "best_ask - best_bid AS spread_swap",
        "best_bid",
        "best_ask",
    )
