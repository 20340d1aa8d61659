"""Jobs that process the trading bots' records. Per-account reports take ``account_ids``, defaulting to all accounts."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.features.quotes import filter_market, materialize_quotes, extract_quotes
from tickloom.schemas import SWAP
from tickloom.session import run_concurrently, materialize, resolve_output_dir
from tickloom.sources.feeds import open_feeds
from tickloom.sources.logs import open_logs
from tickloom.sources.scope import FULL_SCOPE, AccountIds, Scope, filter_by_accounts
from tickloom.sources.store import Store
from tickloom.trading import (
    accounts,
    journal,
    orders,
    performance,
    reports,
    risk,
    screens,
)

_FLOOR_COLUMNS = (
    "snapshot_id",
    "account_id",
    "updated_at",
    "risk_date",
    "equity",
    "equity_floor",
    "status",
)


def _read_executor_events(
    spark: SparkSession, data_dir: str, account_ids: AccountIds = None
) -> DataFrame:
    return filter_by_accounts(
        Store(spark, data_dir).table("executor_events"), account_ids
    )


def _snapshots(
    spark: SparkSession, data_dir: str, account_ids: AccountIds = None
) -> DataFrame:
    return filter_by_accounts(
        Store(spark, data_dir).table("account_snapshots"), account_ids
    )


def _load_closed_trades(
    spark: SparkSession, data_dir: str, account_ids: AccountIds = None
) -> DataFrame:
    return materialize(
        journal.closed_trades(scan_journal(spark, data_dir, account_ids=account_ids))
    )


def _append_new_records(
    spark: SparkSession, table: str, rows: DataFrame, output: str | None
) -> DataFrame:
    store = Store(spark, resolve_output_dir(spark, output))
    store.append_new(table, rows, "event_id")
    return store.table(table)


def record_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append order reports not already in the order table under ``output``, and return the table."""
    return _append_new_records(
        spark,
        "executor_orders",
        orders.order_rows(_read_executor_events(spark, data_dir)),
        output,
    )


def record_fills(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append fill reports not already in the fill table under ``output``, and return the table."""
    return _append_new_records(
        spark,
        "executor_fills",
        orders.fill_rows(_read_executor_events(spark, data_dir)),
        output,
    )


def order_fill_match(
    spark: SparkSession, data_dir: str, account_ids: AccountIds = None
) -> DataFrame:
    """Return each order's latest status, filled amount, average price and fees."""
    return orders.order_fill_match(_read_executor_events(spark, data_dir, account_ids))


def scan_journal(
    spark: SparkSession,
    data_dir: str,
    start_ms: int | None = None,
    end_ms: int | None = None,
    account_ids: AccountIds = None,
) -> DataFrame:
    """Parse bot log lines from a table or log files into typed open, close and feature records."""
    return journal.scan_journal(
        open_logs(spark, data_dir, account_ids), start_ms, end_ms
    )


def write_journal(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scope: Scope = FULL_SCOPE,
) -> DataFrame:
    """Write swap quotes and fills as a tagged text journal in the new directory ``output``, and read it back."""
    output = resolve_output_dir(spark, output)
    books = filter_market(open_feeds(spark, data_dir, scope).table("orderbook"), SWAP)
    fills = scope.select(
        orders.executions(_read_executor_events(spark, data_dir)).selectExpr(
            "*", f"'{SWAP}' AS mkt_type"
        )
    )
    journal.write_journal(
        materialize_quotes(books, "mid_price", "spread", "obi_l1"),
        materialize(fills),
        output,
    )
    return journal.read_written_journal(spark, output)


def journal_trade_report(
    spark: SparkSession,
    data_dir: str,
    start_ms: int | None = None,
    end_ms: int | None = None,
    output: str | None = None,
    account_ids: AccountIds = None,
) -> DataFrame:
    """Report results per bot; write exit reason counts and the last ten closes to the new directory ``output``."""
    output = resolve_output_dir(spark, output)
    trades = materialize(
        journal.trade_records(
            scan_journal(spark, data_dir, start_ms, end_ms, account_ids)
        )
    )
    run_concurrently(
        spark,
        lambda: reports.count_exit_reasons(trades).write.parquet(
            f"{output}/exit_reasons"
        ),
        lambda: reports.latest_closed_trades(trades).write.parquet(
            f"{output}/latest_closes"
        ),
    )
    return reports.build_trade_report(trades)


def exit_reason_counts(
    spark: SparkSession, data_dir: str, account_ids: AccountIds = None
) -> DataFrame:
    """Count each bot's closed trades by exit reason."""
    return reports.count_exit_reasons(
        scan_journal(spark, data_dir, account_ids=account_ids)
    )


def latest_closed_trades(
    spark: SparkSession, data_dir: str, account_ids: AccountIds = None
) -> DataFrame:
    """Return each bot's last ten closed trades."""
    return reports.latest_closed_trades(
        scan_journal(spark, data_dir, account_ids=account_ids)
    )


def trade_cost_models(
    spark: SparkSession, data_dir: str, account_ids: AccountIds = None
) -> DataFrame:
    """Price each logged round trip under the cash, price and flat cost models."""
    return reports.price_round_trips(
        scan_journal(spark, data_dir, account_ids=account_ids)
    )


def daily_risk_ledger(
    spark: SparkSession, data_dir: str, account_ids: AccountIds = None
) -> DataFrame:
    """Rebuild each bot's running daily PnL, stop-loss count and cooldown from its closed trades."""
    return risk.daily_risk_ledger(_load_closed_trades(spark, data_dir, account_ids))


def drawdown_breaker(
    spark: SparkSession, data_dir: str, account_ids: AccountIds = None
) -> DataFrame:
    """Compute each bot's cumulative trade returns, flagging all rows from the first drawdown above 3.5% onwards."""
    return risk.drawdown_breaker(_load_closed_trades(spark, data_dir, account_ids))


def _build_equity_curve(spark: SparkSession, data_dir: str, scope: Scope) -> DataFrame:
    swap_quotes = extract_quotes(
        filter_market(open_feeds(spark, data_dir, scope).table("orderbook"), SWAP),
        "mid_price",
    )
    return performance.equity_curve(
        swap_quotes,
        performance.compute_holdings(
            orders.executions(_read_executor_events(spark, data_dir))
        ),
    )


def equity_curve(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Mark recorded fills to market at every swap quote, and compute the running peak and drawdown."""
    return _build_equity_curve(spark, data_dir, scope).drop("period_return")


def performance_ratios(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute the Sharpe ratio, Sortino ratio and maximum drawdown of each instrument's equity curve."""
    return performance.performance_ratios(_build_equity_curve(spark, data_dir, scope))


def normalize_accounts(
    spark: SparkSession, data_dir: str, account_ids: AccountIds = None
) -> DataFrame:
    """Flatten polled account snapshots into balances and one position per symbol."""
    return accounts.flatten_snapshots(_snapshots(spark, data_dir, account_ids))


def required_margin(
    spark: SparkSession, data_dir: str, account_ids: AccountIds = None
) -> DataFrame:
    """Compute the minimum margin required for each snapshot's positions under the leverage limits."""
    margins = accounts.with_required_margin(_snapshots(spark, data_dir, account_ids))
    return margins.drop("exchange_id", "can_trade", "balance", "positions")


def signal_account_lookup(
    spark: SparkSession, data_dir: str, account_ids: AccountIds = None
) -> DataFrame:
    """Enrich each recorded signal with its account's latest balance and position in that symbol."""
    signals = accounts.extract_signals(
        _read_executor_events(spark, data_dir, account_ids)
    )
    signal_keys = signals.select("event_id", "account_id", "symbol", "timestamp")
    return accounts.with_account_state(
        signal_keys, _snapshots(spark, data_dir, account_ids)
    )


def equity_floor_monitor(
    spark: SparkSession, data_dir: str, account_ids: AccountIds = None
) -> DataFrame:
    """Check each account snapshot against its daily and static equity floors; a breach is permanent."""
    return risk.with_floor_status(
        _snapshots(spark, data_dir, account_ids).drop("positions")
    ).select(*_FLOOR_COLUMNS)


def soft_limit_monitor(
    spark: SparkSession, data_dir: str, account_ids: AccountIds = None
) -> DataFrame:
    """Check each account snapshot against the tighter internal loss limits of 1% daily and 4% overall."""
    snapshots = _snapshots(spark, data_dir, account_ids).drop("positions")
    return risk.with_floor_status(snapshots, risk.SOFT_FLOORS).select(*_FLOOR_COLUMNS)


def _load_risk_screen_inputs(
    spark: SparkSession, data_dir: str, account_ids: AccountIds
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    spreads, ledger = run_concurrently(
        spark,
        lambda: materialize_quotes(
            open_feeds(spark, data_dir).table("orderbook"), "spread_bps"
        ),
        lambda: materialize(daily_risk_ledger(spark, data_dir, account_ids)),
    )
    signals = accounts.extract_signals(
        _read_executor_events(spark, data_dir, account_ids)
    )
    return signals, _snapshots(spark, data_dir, account_ids), spreads, ledger


def signal_risk_screen(
    spark: SparkSession, data_dir: str, account_ids: AccountIds = None
) -> DataFrame:
    """Check each recorded signal against the market, position and daily loss state as of its timestamp."""
    return screens.screen_signals(
        *_load_risk_screen_inputs(spark, data_dir, account_ids)
    )


def account_risk_screen(
    spark: SparkSession, data_dir: str, account_ids: AccountIds = None
) -> DataFrame:
    """Check each recorded signal against account-wide equity floors, leverage limits and market state."""
    return screens.screen_signals_by_account(
        *_load_risk_screen_inputs(spark, data_dir, account_ids)
    )
