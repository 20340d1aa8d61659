"""Trading reports built from ``scan_journal`` records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.costs import CashCosts, FlatCosts, PriceCosts
from tickloom.functions.scalar import BPS, change_bps
from tickloom.operators.relational import top_k
from tickloom.operators.running import last_non_null, running
from tickloom.operators.timeline import Timeline
from tickloom.session import materialize
from tickloom.trading.journal import CLOSE, OPEN, closed_trades, trade_records

ACCOUNT_TIMELINE = Timeline(("account_id",), "ts", "line_id")
POSITION_TIMELINE = Timeline(("account_id", "symbol"), "ts", "line_id")


def build_trade_report(records: DataFrame) -> DataFrame:
    """Aggregate trade counts, win rate and PnL for each account with a closed trade. Breaking even is not a win."""
    close_filter = f"FILTER (WHERE tag = '{CLOSE}')"
    return (
        trade_records(records)
        .groupBy("account_id")
        .agg(
            F.expr(f"count_if(tag = '{OPEN}') AS open_trades"),
            F.expr(f"count(*) {close_filter} AS closed_trades"),
            F.expr(f"100 * avg(int(pnl_usd > 0)) {close_filter} AS win_rate_pct"),
            F.expr(f"sum(pnl_usd) {close_filter} AS total_pnl_usd"),
            F.expr(f"avg(pnl_usd) {close_filter} AS avg_pnl_usd"),
            *(
                F.expr(f"{statistic}(pnl_bps) {close_filter} AS {statistic}_pnl_bps")
                for statistic in ("avg", "min", "max")
            ),
        )
        .filter("closed_trades > 0")
    )


def count_exit_reasons(records: DataFrame) -> DataFrame:
    """Count closed trades by account and exit reason, without normalising the reason text."""
    by_reason = closed_trades(records).groupBy(
        "account_id", F.expr("coalesce(reason, 'unknown') AS reason")
    )
    return by_reason.agg(F.expr("count(*) AS closed_trades"))


def latest_closed_trades(records: DataFrame, limit: int = 10) -> DataFrame:
    """Return each account's last ``limit`` closed trades by log order; ``recency`` 1 is the most recent."""
    latest = top_k(
        closed_trades(records), ["account_id"], [F.desc("line_id")], limit, "recency"
    )
    return latest.select(
        "account_id",
        "recency",
        "line_id",
        "ts",
        "symbol",
        "reason",
        "pnl_usd",
        "pnl_bps",
    )


def price_round_trips(
    records: DataFrame,
    cash_costs: CashCosts = CashCosts(),
    price_costs: PriceCosts = PriceCosts(),
    flat_costs: FlatCosts = FlatCosts(),
) -> DataFrame:
    """Pair each close with the immediately preceding open, and compute long PnL under all three cost models."""
    trades = materialize(
        trade_records(records).select(
            "line_id", "account_id", "symbol", "ts", "tag", "price", "qty"
        )
    )
    pairs = running(
        trades,
        POSITION_TIMELINE,
        include_current=False,
        entry=last_non_null("struct(line_id, ts, tag, price, qty)"),
    )
    entry_price = F.col("entry.price")
    exit_price = F.col("price")
    qty = F.col("entry.qty")
    gross_bps = change_bps(exit_price, entry_price)
    cash_pnl = cash_costs.long_pnl(entry_price, exit_price, qty, entry_price * qty)
    return pairs.filter(f"tag = '{CLOSE}' AND entry.tag = '{OPEN}'").select(
        F.expr("line_id AS close_line_id"),
        F.expr("entry.line_id AS open_line_id"),
        "account_id",
        "symbol",
        F.expr("ts - entry.ts AS hold_ms"),
        gross_bps.alias("gross_bps"),
        cash_pnl.alias("cash_pnl_usd"),
        (F.try_divide(cash_pnl, entry_price * qty) * BPS).alias("cash_bps"),
        change_bps(
            price_costs.sell_at(exit_price), price_costs.buy_at(entry_price)
        ).alias("price_bps"),
        flat_costs.net_bps(gross_bps).alias("flat_bps"),
    )
