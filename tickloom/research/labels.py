"""Labels derived from prices before and after a quote. They contain future data, so never use them as features."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.scalar import change_bps
from tickloom.functions.time import MINUTE_MS
from tickloom.operators.rolling import with_rolling_columns, with_window_extremes
from tickloom.operators.spans import Extreme, with_anchor_extremes
from tickloom.operators.timeline import BY_INSTRUMENT, Timeline
from tickloom.schemas import INSTRUMENT_KEY

# Return horizons are specified in milliseconds and converted to row offsets using this nominal quote interval.
QUOTE_INTERVAL_MS = 100
HORIZONS_MS = (1_000, 2_000, 3_000, 4_000, 5_000)
SAMPLE_GAP_MS = MINUTE_MS


@dataclass(frozen=True)
class MoveLabels:
    """Mid price labels over ``minutes``: past range, largest future move, and whether it reaches ``trigger_bps``."""

    minutes: int = 5
    trigger_bps: float = 12.0

    def extremes(self, mid_col: str) -> dict[str, Extreme]:
        """Return the ``with_anchor_extremes`` aggregations required by ``columns``."""
        offsets_ms = {
            "past": -self.minutes * MINUTE_MS,
            "future": self.minutes * MINUTE_MS,
        }
        return {
            f"{direction}_{agg}": Extreme(agg, mid_col, offsets_ms[direction])
            for direction in offsets_ms
            for agg in ("min", "max")
        }

    def columns(self, mid_col: str) -> list[str]:
        """Return SQL expressions for the label columns."""
        up_bps = f"(greatest(future_max, {mid_col}) / {mid_col} - 1) * 10000"
        down_bps = f"({mid_col} / least(future_min, {mid_col}) - 1) * 10000"
        return [
            f"(greatest(past_max, {mid_col}) - least(past_min, {mid_col})) / {mid_col} * 10000 AS past_range_bps_{self.minutes}m",
            f"{up_bps} AS future_up_bps_{self.minutes}m",
            f"{down_bps} AS future_down_bps_{self.minutes}m",
            f"greatest({up_bps}, {down_bps}) AS future_move_bps_{self.minutes}m",
            f"int(greatest({up_bps}, {down_bps}) >= {self.trigger_bps}D) AS volatility_trigger",
        ]


@dataclass(frozen=True)
class ExcursionLabels:
    """The best, worst and final net return of buying at the ask and selling at any bid within ``max_hold_ms``."""

    max_hold_ms: int = 15 * MINUTE_MS
    fee_bps_per_side: float = 4.0
    profit_bps: float = 8.0
    tolerated_loss_bps: float = 16.0

    def extremes(self) -> dict[str, Extreme]:
        """Return the ``with_anchor_extremes`` aggregations for ``columns``, breaking price ties by earliest quote."""
        return {
            "peak": Extreme(
                "min",
                "struct(-best_bid AS goal, timestamp, seq, best_bid)",
                self.max_hold_ms,
            ),
            "trough": Extreme(
                "min", "struct(best_bid, timestamp, seq)", self.max_hold_ms
            ),
            "final": Extreme(
                "max", "struct(timestamp, seq, best_bid)", self.max_hold_ms
            ),
        }

    def columns(self) -> list[str]:
        """Return SQL expressions for the label columns."""
        max_net_bps, min_net_bps, end_net_bps = (
            f"({quote_col}.best_bid / best_ask - 1) * 10000 - {2 * self.fee_bps_per_side}D"
            for quote_col in self.extremes()
        )
        return [
            f"{max_net_bps} AS max_net_bps",
            f"{min_net_bps} AS min_net_bps",
            f"{end_net_bps} AS end_net_bps",
            f"(peak.timestamp - timestamp) / {MINUTE_MS} AS time_to_max_minutes",
            f"(trough.timestamp - timestamp) / {MINUTE_MS} AS time_to_min_minutes",
            "peak.seq AS max_seq",
            "trough.seq AS min_seq",
            "final.seq AS end_seq",
            "final.timestamp AS end_timestamp",
            f"""CASE WHEN {max_net_bps} >= {self.profit_bps}D AND {min_net_bps} > {-self.tolerated_loss_bps}D THEN 'safe_profit'
                     WHEN {max_net_bps} < 0 THEN 'no_profit' ELSE 'neutral' END AS label""",
        ]


def with_forward_returns(
    numbered_quotes: DataFrame, horizons_ms: Mapping[str, int]
) -> DataFrame:
    """Add the forward mid return in bps for each named horizon; null if it extends past the instrument's last row."""
    lead_offsets = {
        name: horizon // QUOTE_INTERVAL_MS for name, horizon in horizons_ms.items()
    }
    return with_rolling_columns(
        numbered_quotes,
        INSTRUMENT_KEY,
        lambda window: {
            name: change_bps(F.lead("mid_price", n).over(window), "mid_price")
            for name, n in lead_offsets.items()
        },
        after=max(lead_offsets.values()),
    )


def with_move_labels(
    quotes: DataFrame,
    labels: MoveLabels = MoveLabels(),
    timeline: Timeline = BY_INSTRUMENT,
) -> DataFrame:
    """Add the range and move labels to every quote of one market."""
    quote_extremes = with_window_extremes(
        quotes, timeline, "mid_price", labels.minutes * MINUTE_MS
    )
    return quote_extremes.selectExpr(*quotes.columns, *labels.columns("mid_price"))


def with_excursions(
    entries: DataFrame,
    quotes: DataFrame,
    labels: ExcursionLabels = ExcursionLabels(),
    gap_ms: int = SAMPLE_GAP_MS,
) -> DataFrame:
    """Add excursion labels to entries sampled ``gap_ms`` apart; drop any with no later quote in the holding period."""
    entry_extremes = with_anchor_extremes(
        entries, quotes, BY_INSTRUMENT, labels.extremes(), gap_ms
    )
    return entry_extremes.filter("final IS NOT NULL").selectExpr(
        *entries.columns, *labels.columns()
    )
