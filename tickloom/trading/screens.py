"""Pre-trade risk checks that evaluate each recorded signal independently, against the state as of its timestamp."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.scalar import first_match
from tickloom.functions.time import utc_day
from tickloom.operators.asof import Feed, asof_join
from tickloom.operators.timeline import Timeline
from tickloom.schemas import INSTRUMENT_KEY, SPOT, SWAP
from tickloom.session import materialize
from tickloom.trading.accounts import (
    leverage_limit,
    with_account_state,
    with_required_margin,
)
from tickloom.trading.risk import HARD_FLOORS, FloorRule, with_floor_status

PASSED = "passed"


@dataclass(frozen=True)
class RiskLimits:
    """Risk limits shared by ``screen_signals`` and ``screen_signals_by_account``."""

    max_age_ms: int = 3_000
    max_daily_loss_usd: float = 500.0
    max_daily_stops: int = 5
    max_notional_usd: float = 2_500.0
    max_spread_bps: float = 3.0

    def checks(self, *reasons: str) -> list[tuple[str, str]]:
        """Pair each rejection reason with its SQL condition. Missing account or ledger state never rejects a signal."""
        quote_age = "timestamp - greatest(quote_spot.timestamp, quote_swap.timestamp)"
        conditions = {
            "stale": f"({quote_age} <= {self.max_age_ms}) IS NOT TRUE",
            "trading_off": "NOT can_trade",
            "cooldown": "timestamp < cooldown_until",
            "daily_loss": f"today.daily_pnl <= {-self.max_daily_loss_usd}D",
            "stop_limit": f"today.stop_loss_count >= {self.max_daily_stops}",
            "has_position": "position_side IS NOT NULL AND action = 'open'",
            "bad_notional": f"notional_usd IS NULL OR notional_usd > {self.max_notional_usd}D",
            "no_quote": "quote_swap IS NULL",
            "wide_spread": f"quote_swap.spread_bps > {self.max_spread_bps}D",
            "no_edge": "(expected_edge_bps > cost_bps) IS NOT TRUE",
        }
        return [(reason, conditions[reason]) for reason in reasons]


def _with_market_and_ledger_state(
    signals: DataFrame, account_state: DataFrame, quotes: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Add market and ledger state to ``account_state``. Their join keys differ, so the as-of joins run independently."""
    signals = signals.select("event_id", "account_id", *INSTRUMENT_KEY, "timestamp")
    quote_feed = Feed(
        "quote",
        quotes,
        ["timestamp", "spread_bps"],
        split_by="mkt_type",
        variants=(SPOT, SWAP),
    )
    market_state = asof_join(
        signals, [quote_feed], Timeline(INSTRUMENT_KEY, tie="event_id")
    )

    ledger_columns = ["risk_date", "daily_pnl", "stop_loss_count", "cooldown_until"]
    ledger_feed = Feed("ledger", ledger, ledger_columns, time="ts", tie="line_id")
    ledger_state = asof_join(
        signals, [ledger_feed], Timeline(("account_id", "symbol"), tie="event_id")
    )
    same_day_ledger = F.when(
        F.col("ledger.risk_date") == utc_day("timestamp"), F.col("ledger")
    )
    return account_state.join(
        market_state.select("event_id", *quote_feed.outputs), "event_id"
    ).join(
        ledger_state.select(
            "event_id", "ledger.cooldown_until", same_day_ledger.alias("today")
        ),
        "event_id",
    )


def _evaluate_checks(
    state: DataFrame, checks: Sequence[tuple[str | Column, str | Column]]
) -> DataFrame:
    return state.withColumn("reason", first_match(checks, otherwise=PASSED)).selectExpr(
        "event_id",
        "account_id",
        "symbol",
        "timestamp",
        f"reason = '{PASSED}' AS allowed",
        "reason",
    )


def screen_signals(
    signals: DataFrame,
    snapshots: DataFrame,
    quotes: DataFrame,
    ledger: DataFrame,
    limits: RiskLimits = RiskLimits(),
) -> DataFrame:
    """Check each signal against market, position and daily loss limits; ``reason`` is the first failed check."""
    checks = limits.checks(
        *(
            "stale",
            "trading_off",
            "cooldown",
            "daily_loss",
            "stop_limit",
            "has_position",
        ),
        *("bad_notional", "no_quote", "wide_spread", "no_edge"),
    )
    return _evaluate_checks(
        _with_market_and_ledger_state(
            signals, with_account_state(signals, snapshots), quotes, ledger
        ),
        checks,
    )


def screen_signals_by_account(
    signals: DataFrame,
    snapshots: DataFrame,
    quotes: DataFrame,
    ledger: DataFrame,
    limits: RiskLimits = RiskLimits(),
    floors: FloorRule = HARD_FLOORS,
) -> DataFrame:
    """Apply stricter checks that also enforce the account's equity floors and leverage limits on open signals.

    A close signal only reduces risk, so it passes whenever there is a position to close.
    """
    enriched_snapshots = materialize(
        with_required_margin(with_floor_status(snapshots, floors))
    )
    account_state = with_account_state(
        signals, enriched_snapshots, "status", "equity_floor", "required_margin"
    )
    post_trade_margin = F.col("required_margin") + F.col(
        "notional_usd"
    ) / leverage_limit(F.col("symbol"))
    checks = [
        (PASSED, "action = 'close' AND position_side IS NOT NULL"),
        ("no_position", "action = 'close'"),
        ("bad_action", "action IS DISTINCT FROM 'open'"),
        ("no_account", "snapshot_id IS NULL"),
        ("account_stale", f"snapshot_age_ms > {limits.max_age_ms}"),
        (F.col("status"), "status <> 'ok'"),
        *limits.checks(
            "trading_off",
            "stale",
            "cooldown",
            "stop_limit",
            "has_position",
            "bad_notional",
        ),
        ("bad_notional", "notional_usd <= 0"),
        ("over_margin", post_trade_margin > F.col("equity")),
        ("no_quote", "quote_swap.spread_bps < 0"),
        *limits.checks("no_quote", "wide_spread", "no_edge"),
        (
            "no_headroom",
            f"equity - notional_usd * cost_bps / 10000 <= equity_floor + {floors.buffer}D",
        ),
    ]
    return _evaluate_checks(
        _with_market_and_ledger_state(signals, account_state, quotes, ledger), checks
    )
