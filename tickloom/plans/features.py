"""Jobs that derive bars and features from the stored feeds."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.features import (
    alignment,
    alpha,
    bars,
    flow,
    live,
    maker,
    taker,
    volatility,
)
from tickloom.features.quotes import (
    IMBALANCE_DEPTHS,
    INSTRUMENT_ROW_COLUMNS,
    SERIES_ROW_COLUMNS,
    filter_market,
    materialize_quotes,
    extract_quotes,
    with_book_metrics,
    with_imbalances,
)
from tickloom.functions.book import TOP_COLUMNS
from tickloom.ingest.messages import valid_records
from tickloom.operators.timeline import BY_SERIES, ROW_NO_COLUMN
from tickloom.schemas import SWAP
from tickloom.session import repartition_for_parsing
from tickloom.sources.feeds import open_feeds
from tickloom.sources.scope import FULL_SCOPE, Scope
from tickloom.sources.store import Store
from tickloom.trading.orders import executions
from tickloom.trading.performance import compute_holdings


def _read_order_books(spark: SparkSession, data_dir: str, scope: Scope) -> DataFrame:
    return open_feeds(spark, data_dir, scope).table("orderbook")


def book_metrics(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute top of book, micro price and the cost of sweeping all asks for every snapshot, including invalid ones."""
    metric_columns = [
        "best_bid",
        "best_ask",
        "mid_price",
        "spread",
        "spread_bps",
        "micro_price",
    ]
    impact_columns = ["sim_buy_price_avg", "buy_impact_bps"]
    return with_book_metrics(_read_order_books(spark, data_dir, scope)).select(
        *SERIES_ROW_COLUMNS, *metric_columns, *impact_columns
    )


def book_imbalance(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute order book imbalance at five depths for every snapshot."""
    imbalance_columns = [f"obi_l{depth}" for depth in IMBALANCE_DEPTHS]
    return with_imbalances(_read_order_books(spark, data_dir, scope)).select(
        *SERIES_ROW_COLUMNS, *imbalance_columns
    )


def trade_flow_bars(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Aggregate signed and total trade flow into right-closed bars at six intervals."""
    return bars.trade_flow_bars(open_feeds(spark, data_dir, scope).table("trades"))


def book_ofi_bars(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Aggregate order flow imbalance from top-of-book changes into right-closed bars at six intervals."""
    books = _read_order_books(spark, data_dir, scope)
    return bars.order_flow_bars(
        bars.with_order_flow_steps(
            extract_quotes(books, *TOP_COLUMNS), timeline=BY_SERIES.checked(books)
        )
    )


def last_price_bars(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Resample each order book series to its last mid price per second."""
    return bars.last_price_bars(
        extract_quotes(_read_order_books(spark, data_dir, scope), "mid_price")
    )


def trades_with_quotes(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """As-of join each stored trade to the prevailing quote."""
    tables = open_feeds(spark, data_dir, scope)
    trades = tables.table("trades").select(*SERIES_ROW_COLUMNS, "price")
    return alignment.trades_with_quotes(
        trades, materialize_quotes(tables.table("orderbook"), "best_bid", "best_ask")
    )


def basis_premium(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute the perpetual's basis to spot and its premium over a non-stale mark price at every swap quote."""
    tables = open_feeds(spark, data_dir, scope)
    return alignment.basis_premium(
        materialize_quotes(tables.table("orderbook"), "mid_price"),
        tables.table("mark_price"),
    )


def align_feeds(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """As-of join seven other feeds to every swap quote, adding each feed's latest value and its age."""
    return alignment.market_state(open_feeds(spark, data_dir, scope))


def interval_trades(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Aggregate the trades between each quote and the next, and flag whether they traded through its bid or ask."""
    tables = open_feeds(spark, data_dir, scope)
    return alignment.interval_trades(
        materialize_quotes(tables.table("orderbook"), "best_bid", "best_ask"),
        tables.table("trades"),
    )


def lagged_returns(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute returns over the past 1, 5, 15 and 60 minutes at every swap quote."""
    return volatility.lagged_returns(
        materialize_quotes(
            filter_market(_read_order_books(spark, data_dir, scope), SWAP), "mid_price"
        )
    )


def realized_volatility(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute 1-, 5-, 15- and 60-minute realized volatility per swap quote, where the window is nearly complete."""
    return volatility.realized_volatility(
        materialize_quotes(
            filter_market(_read_order_books(spark, data_dir, scope), SWAP), "mid_price"
        )
    )


def rolling_sigma(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute the mid price's standard deviation over 100 quotes and derive the market maker's model spread from it."""
    return volatility.rolling_sigma(
        materialize_quotes(_read_order_books(spark, data_dir, scope), "mid_price")
    )


def rolling_hour_stats(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute the one-hour rolling mean, variance and variation of the best swap bid, plus the variation's z-score."""
    return volatility.rolling_hour_stats(
        materialize_quotes(
            filter_market(_read_order_books(spark, data_dir, scope), SWAP), "best_bid"
        )
    )


def trailing_ofi(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute order flow imbalance over trailing one- and two-second windows for each quote."""
    books = _read_order_books(spark, data_dir, scope)
    return flow.trailing_order_flow(
        extract_quotes(books, *TOP_COLUMNS), timeline=BY_SERIES.checked(books)
    ).drop(*TOP_COLUMNS)


def trailing_trade_flow(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute signed turnover over trailing one- and two-second windows for each trade."""
    return flow.trailing_trade_flow(open_feeds(spark, data_dir, scope).table("trades"))


def taker_features(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Build the main feature table: returns, volatility, trade flow, order flow and book state for every swap quote."""
    return taker.taker_features(open_feeds(spark, data_dir, scope))


def maker_features(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute row-window flows, imbalance, basis, premium and momentum flags for every swap quote."""
    return maker.maker_features(open_feeds(spark, data_dir, scope)).drop(ROW_NO_COLUMN)


def alpha_scores(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the clipped maker and taker alpha scores and their inputs for every spot quote."""
    input_columns = ["basis", "momentum", "spot_flow", "weighted_obi"]
    scores = alpha.alpha_scores(open_feeds(spark, data_dir, scope))
    return scores.select(
        *INSTRUMENT_ROW_COLUMNS, *input_columns, "maker_alpha", "taker_alpha"
    )


def skewed_quotes(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute the market maker's bid and ask at every spot quote, skewed by alpha and inventory from recorded fills."""
    holdings = compute_holdings(
        executions(Store(spark, data_dir).table("executor_events"))
    )
    return alpha.skewed_quotes(
        alpha.alpha_scores(open_feeds(spark, data_dir, scope), holdings=holdings)
    )


def replay_live_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the live features after every captured bus message in batch mode, for backfills and post-mortems."""
    records = valid_records(
        repartition_for_parsing(Store(spark, data_dir).table("stream_messages")),
        live.LIVE_TABLES,
    )
    return live.live_features(live.measure_lists(live.live_events(records))).drop(
        "published_ms"
    )
