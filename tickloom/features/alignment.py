"""Time-align market data feeds that update at different times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.features.quotes import (
    INSTRUMENT_ROW_COLUMNS,
    SERIES_ROW_COLUMNS,
    filter_market,
    materialize_quotes,
    valid_trades,
)
from tickloom.operators.asof import Feed, asof_join
from tickloom.operators.relational import union_all
from tickloom.operators.running import last_non_null, running
from tickloom.operators.timeline import BY_INSTRUMENT, BY_SERIES
from tickloom.schemas import SERIES_KEY, SPOT, SWAP
from tickloom.session import materialize
from tickloom.sources.store import TableProvider

# A mark price or swap trade older than this is too stale to join to a quote.
FRESHNESS_TOLERANCE_MS = 100


def trades_with_quotes(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """As-of join each trade to the prevailing quote in the same series."""
    quote_feed = Feed("quote", quotes, ["seq", "timestamp", "best_bid", "best_ask"])
    return asof_join(trades, [quote_feed], BY_SERIES).selectExpr(
        *trades.columns,
        "quote.seq AS quote_seq",
        "quote.timestamp AS quote_timestamp",
        "quote.best_bid",
        "quote.best_ask",
    )


def basis_premium(
    quotes: DataFrame,
    mark_prices: DataFrame,
    tolerance_ms: int = FRESHNESS_TOLERANCE_MS,
) -> DataFrame:
    """Compute each swap quote's ``basis`` to the spot mid and its premium over the mark price.

    The basis is 0 without a spot quote. The premium is null without a mark price within ``tolerance_ms``.
    """
    feeds = [
        Feed("mid_price_spot", filter_market(quotes, SPOT), "mid_price"),
        Feed("mark", mark_prices, ["mark_price"], tolerance_ms=tolerance_ms),
    ]
    return asof_join(filter_market(quotes, SWAP), feeds, BY_INSTRUMENT).selectExpr(
        *INSTRUMENT_ROW_COLUMNS,
        "mid_price AS mid_price_swap",
        "mid_price_spot",
        "mark.mark_price",
        "coalesce(mid_price - mid_price_spot, 0D) AS basis",
        "mid_price - mark.mark_price AS premium_discount",
    )


def market_state(tables: TableProvider) -> DataFrame:
    """Return each swap quote with the latest value and age of the instrument's seven other feeds."""
    quotes = materialize_quotes(tables.table("orderbook"), "mid_price")
    trades = valid_trades(tables.table("trades"))
    sources = {
        "mid_price_spot": (filter_market(quotes, SPOT), "mid_price"),
        "trade_price_spot": (filter_market(trades, SPOT), "price"),
        "trade_price_swap": (filter_market(trades, SWAP), "price"),
        "mark_price": (tables.table("mark_price"), "mark_price"),
        "open_interest_amount": (tables.table("open_interest"), "open_interest_amount"),
        "funding_rate": (tables.table("funding_rate"), "funding_rate"),
        "liquidation_price": (tables.table("liquidations"), "price"),
    }
    feeds, columns = [], []
    for name, (source_df, value_column) in sources.items():
        feeds.append(Feed(name, source_df, [value_column, "timestamp"]))
        columns += [
            f"{name}.{value_column} AS {name}",
            f"timestamp - {name}.timestamp AS {name}_age_ms",
        ]
    aligned = asof_join(filter_market(quotes, SWAP), feeds, BY_INSTRUMENT)
    return aligned.selectExpr(
        *INSTRUMENT_ROW_COLUMNS, "mid_price AS mid_price_swap", *columns
    )


def interval_trades(
    quotes: DataFrame, trades: DataFrame, cross_threshold: float = 2.5
) -> DataFrame:
    """Aggregate the trades between each quote and the next, bounds inclusive. The last quote of a series is dropped.

    A side is ``crossed`` when a trade printed at least ``cross_threshold`` beyond it, which would have filled a resting
    order.

    To avoid a range join, trades are aggregated per millisecond and sorted just before quotes with the same timestamp,
    which assigns each to the preceding quote. A quote also counts the trades at its own timestamp.
    """
    trades_per_ms = materialize(
        valid_trades(trades)
        .groupBy("timestamp", *SERIES_KEY)
        .agg(
            F.expr(
                "struct(timestamp, count(*) AS trades, min(price) AS low, max(price) AS high) AS print"
            )
        )
    )
    events = union_all(
        [
            quotes.selectExpr(
                *SERIES_ROW_COLUMNS,
                "struct(seq, timestamp, best_bid, best_ask) AS quote",
            ),
            trades_per_ms,
        ]
    )
    forward_filled = running(
        events,
        BY_SERIES,
        include_current=False,
        open_quote=last_non_null("quote"),
        last_print=last_non_null("print"),
    )
    contributions = forward_filled.selectExpr(
        *SERIES_KEY,
        """stack(2, open_quote, print, quote.timestamp,
                    quote, IF(last_print.timestamp = timestamp, last_print, NULL), NULL)
           AS (owner, share, closed_at)""",
    )
    return (
        contributions.filter("owner IS NOT NULL")
        .groupBy(
            "owner.seq",
            *SERIES_KEY,
            "owner.timestamp",
            "owner.best_bid",
            "owner.best_ask",
        )
        .agg(
            F.expr("max(closed_at) AS next_timestamp"),
            F.expr("coalesce(sum(share.trades), 0) AS trade_count"),
            F.expr("min(share.low) AS min_price"),
            F.expr("max(share.high) AS max_price"),
            F.expr("min(share.timestamp) AS first_trade_timestamp"),
        )
        .filter("next_timestamp IS NOT NULL")
        .selectExpr(
            "* EXCEPT (best_bid, best_ask)",
            f"coalesce(min_price <= best_bid - {cross_threshold}D, false) AS bid_crossed",
            f"coalesce(max_price >= best_ask + {cross_threshold}D, false) AS ask_crossed",
        )
    )
