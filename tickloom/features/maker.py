"""The momentum feature set: flows over a fixed number of quotes, imbalance, basis and premium."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.features.alignment import FRESHNESS_TOLERANCE_MS
from tickloom.features.quotes import (
    INSTRUMENT_ROW_COLUMNS,
    filter_market,
    materialize_quotes,
    valid_trades,
)
from tickloom.functions.book import EPSILON
from tickloom.functions.trades import signed_by_side
from tickloom.operators.asof import Feed, asof_join
from tickloom.operators.rolling import with_rolling_columns
from tickloom.operators.running import last_non_null, number_rows
from tickloom.operators.timeline import BY_INSTRUMENT, ROW_NO_COLUMN
from tickloom.schemas import INSTRUMENT_KEY, SPOT, SWAP
from tickloom.session import materialize
from tickloom.sources.store import TableProvider

# Window lengths in quotes. Column names use seconds, assuming one quote every 100 ms.
SWAP_FLOW_ROWS = 10
SPOT_FLOW_ROWS = 20
OPEN_INTEREST_LAG_ROWS = 10


@dataclass(frozen=True)
class MomentumRule:
    """Thresholds that the features must all exceed for a long signal.

    A short signal requires every feature to be below its negated threshold, and rising open interest.
    """

    swap_ofi_1s: float = 30.0
    swap_obi_l5: float = 0.75
    spot_ofi_2s: float = 15.0
    spot_obi_l5: float = 0.5


def maker_features(
    tables: TableProvider, rule: MomentumRule = MomentumRule()
) -> DataFrame:
    """Return one numbered feature row per swap quote, with the flags ``signal_long`` (1) and ``signal_short`` (-1).

    The flows are rolling sums of the signed size of the latest trade as of each quote. Trades are therefore sampled:
    a trade may be counted several times or not at all.
    """
    quote_columns = ("best_bid", "best_ask", "mid_price", "spread", "buy_impact_bps")
    quotes = materialize_quotes(
        tables.table("orderbook"), *quote_columns, "obi_l5", imbalance_epsilon=EPSILON
    )
    trades = valid_trades(tables.table("trades")).withColumn(
        "size", signed_by_side("amount")
    )
    feeds = [
        Feed("spot", filter_market(quotes, SPOT), ["mid_price", "obi_l5"]),
        Feed("interest", tables.table("open_interest"), ["open_interest_amount"]),
        Feed("spot_size", filter_market(trades, SPOT), "size"),
        Feed(
            "swap_trade",
            filter_market(trades, SWAP),
            ["size"],
            tolerance_ms=FRESHNESS_TOLERANCE_MS,
        ),
        Feed(
            "mark",
            tables.table("mark_price"),
            ["mark_price"],
            tolerance_ms=FRESHNESS_TOLERANCE_MS,
        ),
    ]
    aligned = asof_join(
        filter_market(quotes, SWAP).drop("mkt_type"), feeds, BY_INSTRUMENT, dense=True
    ).selectExpr(
        *INSTRUMENT_ROW_COLUMNS,
        *quote_columns,
        "obi_l5 AS swap_obi_l5",
        "spot.obi_l5 AS spot_obi_l5",
        "coalesce(swap_trade.size, 0D) AS swap_size",
        "coalesce(spot_size, 0D) AS spot_size",
        "interest.open_interest_amount AS open_interest",
        "coalesce(mid_price - spot.mid_price, 0D) AS basis",
        "mid_price - mark.mark_price AS premium_discount",
    )
    numbered = number_rows(
        materialize(aligned),
        BY_INSTRUMENT,
        open_interest=last_non_null("open_interest"),
    )

    def build_rolling_columns(window):
        def sum_over_full_window(column: str, window_rows: int):
            return F.when(
                F.col(ROW_NO_COLUMN) >= window_rows - 1,
                F.sum(column).over(window.rowsBetween(1 - window_rows, 0)),
            )

        open_interest_change = F.col("open_interest") - F.lag(
            "open_interest", OPEN_INTEREST_LAG_ROWS
        ).over(window)
        return {
            "swap_ofi_1s": sum_over_full_window("swap_size", SWAP_FLOW_ROWS).otherwise(
                0.0
            ),
            "spot_ofi_2s": sum_over_full_window("spot_size", SPOT_FLOW_ROWS),
            "oi_momentum": F.coalesce(open_interest_change, F.lit(0.0)),
        }

    long_condition = " AND ".join(
        f"{name} > {threshold}D" for name, threshold in vars(rule).items()
    )
    short_condition = " AND ".join(
        f"{name} < {-threshold}D" for name, threshold in vars(rule).items()
    )
    lookback_rows = max(SWAP_FLOW_ROWS, SPOT_FLOW_ROWS, OPEN_INTEREST_LAG_ROWS)
    return with_rolling_columns(
        numbered, INSTRUMENT_KEY, build_rolling_columns, before=lookback_rows
    ).selectExpr(
        *INSTRUMENT_ROW_COLUMNS,
        ROW_NO_COLUMN,
        *quote_columns,
        f"IF({long_condition}, 1, 0) AS signal_long",
        f"IF({short_condition} AND oi_momentum > 0, -1, 0) AS signal_short",
        *vars(rule),
        "oi_momentum",
        "basis",
        "premium_discount",
    )
