"""Mark-to-market performance of recorded fills, aggregated across accounts per instrument."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.features.quotes import INSTRUMENT_ROW_COLUMNS
from tickloom.functions.trades import signed_by_side
from tickloom.operators.asof import Feed, asof_join
from tickloom.operators.relational import lookup_join
from tickloom.operators.running import highest, last_non_null, running, total
from tickloom.operators.timeline import BY_INSTRUMENT, Timeline
from tickloom.schemas import INSTRUMENT_KEY
from tickloom.session import materialize

TAKER_FEE = 0.0005
STARTING_CAPITAL = 100_000.0
MINUTES_PER_YEAR = 525_600

# Fallback downside deviation for an equity curve with no negative returns.
_DOWNSIDE_EPSILON = 1e-8


def compute_holdings(fills: DataFrame, fee: float = TAKER_FEE) -> DataFrame:
    """Compute each instrument's cumulative ``cash`` and ``inventory`` after each fill timestamp, starting from zero."""
    deltas = fills.groupBy("timestamp", *INSTRUMENT_KEY).agg(
        F.expr(
            f"sum(price * amount * IF(side = 'buy', {-(1 + fee)}D, {1 - fee}D)) AS cash"
        ),
        F.sum(signed_by_side("amount")).alias("inventory"),
    )
    totals = {name: total(name) for name in ("cash", "inventory")}
    return materialize(
        running(deltas, Timeline(INSTRUMENT_KEY, tie=None, has_bursts=False), **totals)
    )


def equity_curve(
    quotes: DataFrame, holdings: DataFrame, capital: float = STARTING_CAPITAL
) -> DataFrame:
    """Compute equity, peak equity, drawdown and ``period_return`` at each quote of the instruments in ``holdings``."""
    traded_quotes = lookup_join(
        quotes, holdings.select(*INSTRUMENT_KEY).distinct(), INSTRUMENT_KEY, "left_semi"
    )
    valuations = (
        asof_join(
            materialize(traded_quotes),
            [Feed("held", holdings, ["cash", "inventory"], tie=None)],
            BY_INSTRUMENT,
        )
        .selectExpr(
            "*",
            "coalesce(held.cash, 0D) AS cash",
            "coalesce(held.inventory, 0D) AS inventory",
        )
        .selectExpr(
            *INSTRUMENT_ROW_COLUMNS,
            "cash",
            "inventory",
            f"{capital}D + cash + inventory * mid_price AS equity",
        )
    )
    history = running(
        materialize(valuations),
        BY_INSTRUMENT,
        include_current=False,
        peak=highest("equity"),
        previous=last_non_null("equity"),
    )
    return history.selectExpr("*", "greatest(peak, equity) AS peak_equity").selectExpr(
        *valuations.columns,
        "peak_equity",
        "try_divide(peak_equity - equity, peak_equity) AS drawdown",
        "try_divide(equity, previous) - 1 AS period_return",
    )


def performance_ratios(
    curve: DataFrame, periods_per_year: int = MINUTES_PER_YEAR
) -> DataFrame:
    """Compute annualised Sharpe and Sortino ratios and maximum drawdown for each curve with non-zero volatility."""
    return (
        curve.groupBy(*INSTRUMENT_KEY)
        .agg(
            F.expr("count(period_return) AS return_count"),
            F.expr("avg(period_return) AS mean"),
            F.expr("stddev_pop(period_return) AS deviation"),
            F.expr(
                f"coalesce(stddev_pop(IF(period_return < 0, period_return, NULL)), {_DOWNSIDE_EPSILON}D) AS downside"
            ),
            F.expr("max(drawdown) AS max_drawdown"),
        )
        .filter("deviation > 0")
        .selectExpr(
            *INSTRUMENT_KEY,
            "return_count",
            f"mean / deviation * sqrt({periods_per_year}) AS sharpe",
            f"try_divide(mean, downside) * sqrt({periods_per_year}) AS sortino",
            "max_drawdown",
        )
    )
