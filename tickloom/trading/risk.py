"""Reconstruct risk state from trading bot records: daily ledgers, drawdowns and equity floors."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.scalar import first_match
from tickloom.functions.time import MINUTE_MS, utc_day
from tickloom.operators.running import first_non_null, highest, running, total
from tickloom.operators.timeline import Timeline
from tickloom.session import materialize
from tickloom.trading.reports import ACCOUNT_TIMELINE, POSITION_TIMELINE

COOLDOWN_MS = 3_000
MAX_DRAWDOWN_BPS = 350.0

_SNAPSHOT_TIMELINE = Timeline(("account_id",), "updated_at", "snapshot_id")


@dataclass(frozen=True)
class FloorRule:
    """Equity floors set by a daily loss limit on the opening balance and a total loss limit on the initial balance."""

    initial_balance: float = 100_000.0
    daily_loss: float = 0.03
    total_loss: float = 0.06
    buffer_share: float = 0.0025
    day_starts_at_ms: int = 30 * MINUTE_MS

    @property
    def buffer(self) -> float:
        """The headroom above the equity floor that an account needs to open new trades."""
        return self.initial_balance * self.buffer_share

    def readings(self, snapshots: DataFrame) -> DataFrame:
        """Add each snapshot's ``risk_date``, ``equity``, ``wallet`` and ``valid`` (both balances are positive)."""
        return snapshots.withColumns(
            {
                "risk_date": utc_day("updated_at", self.day_starts_at_ms),
                "equity": F.col("balance.margin_balance"),
                "wallet": F.col("balance.wallet_balance"),
                "valid": F.expr(
                    "coalesce(balance.margin_balance > 0 AND balance.wallet_balance > 0, false)"
                ),
            }
        )

    def floor(self, opening_wallet: Column) -> Column:
        """Return the higher of the daily and total loss floors."""
        return F.greatest(
            opening_wallet * (1 - self.daily_loss),
            F.lit(self.initial_balance * (1 - self.total_loss)),
        )

    def status(self) -> Column:
        """Classify a snapshot using its ``valid``, ``breached``, ``equity`` and ``equity_floor`` columns."""
        cases = [
            ("invalid", "NOT valid"),
            ("breached", "breached"),
            ("buffer", f"equity <= equity_floor + {self.buffer}D"),
        ]
        return first_match(cases, otherwise="ok")


HARD_FLOORS = FloorRule()
# Tighter internal limits that give early warning before a hard limit terminates the account.
SOFT_FLOORS = FloorRule(daily_loss=0.01, total_loss=0.04)


def with_floor_status(snapshots: DataFrame, rule: FloorRule = HARD_FLOORS) -> DataFrame:
    """Add ``risk_date``, ``equity``, ``equity_floor`` and ``status``. A breach is permanent."""
    daily_timeline = replace(_SNAPSHOT_TIMELINE, keys=("account_id", "risk_date"))
    floors = running(
        rule.readings(snapshots),
        daily_timeline,
        opening_wallet=first_non_null("IF(valid, wallet, NULL)"),
    ).withColumn(
        "equity_floor", F.when(F.col("valid"), rule.floor(F.col("opening_wallet")))
    )
    with_breach_flag = running(
        materialize(floors),
        _SNAPSHOT_TIMELINE,
        breached=highest("equity <= equity_floor"),
    )
    return with_breach_flag.withColumn("status", rule.status()).drop(
        "wallet", "valid", "opening_wallet", "breached"
    )


def daily_risk_ledger(closes: DataFrame, cooldown_ms: int = COOLDOWN_MS) -> DataFrame:
    """Compute running PnL and stop-loss count per account, symbol and UTC day, plus each close's cooldown expiry."""
    closes = closes.select(
        *("line_id", "account_id", "symbol", "ts"),
        utc_day("ts").alias("risk_date"),
        F.expr("pnl_usd AS daily_pnl"),
        F.expr("IF(reason = 'stop_loss', 1L, 0L) AS stop_loss_count"),
        F.expr("IF(reason = 'stop_loss', ts, NULL) AS last_stop_ts"),
    )
    daily_timeline = replace(
        POSITION_TIMELINE, keys=(*POSITION_TIMELINE.keys, "risk_date")
    )
    daily_totals = running(
        closes,
        daily_timeline,
        daily_pnl=total("daily_pnl"),
        stop_loss_count=total("stop_loss_count"),
    )
    ledger = running(
        materialize(daily_totals),
        POSITION_TIMELINE,
        last_stop_ts=highest("last_stop_ts"),
    )
    return ledger.withColumn("cooldown_until", F.col("ts") + cooldown_ms)


def drawdown_breaker(
    closes: DataFrame, max_drawdown_bps: float = MAX_DRAWDOWN_BPS
) -> DataFrame:
    """Compute each account's cumulative return and drawdown after each close.

    Once the drawdown exceeds ``max_drawdown_bps``, the account stays ``halted``.
    """
    totals = running(
        closes.select("line_id", "account_id", "ts", "pnl_bps"),
        ACCOUNT_TIMELINE,
        total_bps=total("pnl_bps"),
    )
    peaks = running(
        materialize(totals.drop("pnl_bps")),
        ACCOUNT_TIMELINE,
        peak_bps=highest("greatest(total_bps, 0D)"),
    )
    drawdowns = materialize(
        peaks.withColumn("drawdown_bps", F.expr("peak_bps - total_bps"))
    )
    return running(
        drawdowns,
        ACCOUNT_TIMELINE,
        halted=highest(f"drawdown_bps > {max_drawdown_bps}D"),
    )
