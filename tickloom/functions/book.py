"""Order book expressions.

Depth expressions read ``bid_prices``, ``bid_volumes``, ``ask_prices`` and ``ask_volumes``; the others read the columns
from ``top_of_book``. Sums over levels are unrolled because higher-order array functions do not support codegen and
are several times slower.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.schemas import BOOK_DEPTH

# Added to volume denominators so that an empty book yields 0 instead of null.
EPSILON = 1e-8

TOP_COLUMNS = ("best_bid", "best_ask", "bid_volume", "ask_volume")


def top_of_book() -> dict[str, Column]:
    """Return columns for the best prices and volumes, mid price and spread; null where a side is empty."""
    bid = "get(bid_prices, 0)"
    ask = "get(ask_prices, 0)"
    return {
        "best_bid": F.expr(bid),
        "best_ask": F.expr(ask),
        "bid_volume": F.expr("get(bid_volumes, 0)"),
        "ask_volume": F.expr("get(ask_volumes, 0)"),
        "mid_price": F.expr(f"({bid} + {ask}) / 2"),
        "spread": F.expr(f"{ask} - {bid}"),
    }


def is_quote() -> Column:
    """Check that the snapshot is tradable: the best price and volume are positive on both sides."""
    return F.expr("best_bid > 0 AND best_ask > 0 AND bid_volume > 0 AND ask_volume > 0")


def spread_bps() -> Column:
    """Return the spread in basis points of the mid price."""
    return F.expr("try_divide(spread, mid_price) * 10000")


def micro_price(epsilon: float = EPSILON) -> Column:
    """Average the best prices weighted by opposite-side volume, which skews the result towards the thinner side."""
    return F.expr(
        f"try_divide(best_bid * ask_volume + best_ask * bid_volume, bid_volume + ask_volume + {epsilon}D)"
    )


def _ladder_sum(depth: int, *array_columns: str) -> str:
    """Build SQL for the sum product of ``array_columns`` over ``depth`` levels; null or missing levels count as 0."""
    products = (
        " * ".join(f"get({column}, {level})" for column in array_columns)
        for level in range(depth)
    )
    return "(" + " + ".join(f"coalesce({product}, 0D)" for product in products) + ")"


def imbalance(depth: int, epsilon: float = 0.0) -> Column:
    """Return the order book volume imbalance over the top ``depth`` levels, from -1 (all asks) to 1 (all bids)."""
    bids = _ladder_sum(depth, "bid_volumes")
    asks = _ladder_sum(depth, "ask_volumes")
    return F.expr(f"try_divide({bids} - {asks}, {bids} + {asks} + {epsilon}D)")


def ladder_buy_price(depth: int = BOOK_DEPTH) -> Column:
    """Return the volume-weighted average price of the top ``depth`` ask levels."""
    notional = _ladder_sum(depth, "ask_prices", "ask_volumes")
    volume = _ladder_sum(depth, "ask_volumes")
    return F.expr(f"try_divide({notional}, {volume} + {EPSILON}D)")


def order_flow_step(old: str = "", new: str = "") -> Column:
    """Return the order flow imbalance (net buying pressure) between ``TOP_COLUMNS`` prefixed with ``old`` and ``new``.

    See Cont, Kukanov and Stoikov, "The Price Impact of Order Book Events" (2014).
    """
    return F.expr(f"""
        CASE WHEN {new}best_bid > {old}best_bid THEN {new}bid_volume
             WHEN {new}best_bid = {old}best_bid THEN {new}bid_volume - {old}bid_volume
             WHEN {new}best_bid < {old}best_bid THEN -{old}bid_volume END
      + CASE WHEN {new}best_ask < {old}best_ask THEN -{new}ask_volume
             WHEN {new}best_ask = {old}best_ask THEN {old}ask_volume - {new}ask_volume
             WHEN {new}best_ask > {old}best_ask THEN {old}ask_volume END""")
