"""Lagged returns and volatility features."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.features.bars import last_price_bars
from tickloom.features.quotes import INSTRUMENT_ROW_COLUMNS, SERIES_ROW_COLUMNS
from tickloom.functions.time import HOUR_MS, MINUTE_MS, SECOND_MS
from tickloom.operators.asof import Feed, asof_join
from tickloom.operators.blocks import Blocks
from tickloom.operators.rolling import (
    with_rolling_columns,
    with_trailing_sums,
    with_window_moments,
    with_overlap,
)
from tickloom.operators.running import last_non_null, number_rows, running
from tickloom.operators.timeline import (
    BY_INSTRUMENT,
    BY_SERIES,
    ROW_NO_COLUMN,
    Timeline,
)
from tickloom.schemas import INSTRUMENT_KEY, SERIES_KEY
from tickloom.session import materialize_with_counts

HORIZONS_MIN = (1, 5, 15, 60)
MIN_COVERAGE = 0.98

# Fallback sigma values for the warm-up period (window not yet full) and for windows with constant prices.
WARMUP_SIGMA = 1.0
FLAT_SIGMA = 0.001


def past_price_feed(
    quotes_df: DataFrame, minutes: Sequence[int] = HORIZONS_MIN
) -> Feed:
    """Shift one market's mid prices forward in time by each horizon, so an as-of join returns the lagged price."""
    shifted_df = quotes_df.selectExpr(
        "*", f"explode(array({', '.join(map(str, minutes))})) AS minutes"
    ).withColumn("timestamp", F.expr(f"timestamp + minutes * {MINUTE_MS}L"))
    return Feed("past", shifted_df, "mid_price", split_by="minutes", variants=minutes)


def return_columns(minutes: Sequence[int] = HORIZONS_MIN) -> list[str]:
    """Build SQL expressions for signed and absolute returns. Requires ``past_price_feed`` to be joined first."""
    return_exprs = {
        f"return_bps_{m}m": f"(mid_price / past_{m} - 1) * 10000" for m in minutes
    }
    return [f"{expr} AS {name}" for name, expr in return_exprs.items()] + [
        f"abs({expr}) AS abs_{name}" for name, expr in return_exprs.items()
    ]


def lagged_returns(
    quotes_df: DataFrame, minutes: Sequence[int] = HORIZONS_MIN
) -> DataFrame:
    """Compute the return over each horizon for every quote in one market; null until there is enough history."""
    joined_df = asof_join(
        quotes_df, [past_price_feed(quotes_df, minutes)], BY_INSTRUMENT
    )
    return joined_df.selectExpr(*INSTRUMENT_ROW_COLUMNS, *return_columns(minutes))


def volatility_feed(
    quotes_df: DataFrame,
    minutes: Sequence[int] = HORIZONS_MIN,
    min_coverage: float = MIN_COVERAGE,
) -> Feed:
    """Build a feed of ``realized_vol_bps_{m}m`` for each second that has a quote.

    Realized volatility is the square root of the sum of squared one-second log returns. It is null if the fraction of
    seconds in the window with a return is below ``min_coverage``, since a sparse window would understate risk.
    """
    max_window_ms = max(minutes) * MINUTE_MS
    bars_df = last_price_bars(quotes_df).select(*INSTRUMENT_KEY, "bar_end", "last_mid")
    bars_df, counts = materialize_with_counts(bars_df, rows="true")
    timeline = Timeline(
        INSTRUMENT_KEY,
        "bar_end",
        None,
        4 * max_window_ms,
        has_bursts=False,
        row_count=counts["rows"],
    )
    returns_df = running(
        bars_df, timeline, include_current=False, previous=last_non_null("last_mid")
    ).selectExpr(
        *INSTRUMENT_KEY,
        "bar_end",
        "pow(ln(last_mid / previous), 2) AS squared",
        "int(previous IS NOT NULL) AS known",
    )
    lookbacks_ms = {f"{m}m": m * MINUTE_MS - 1 for m in minutes}
    blocks = Blocks(timeline)
    overlapping_df = blocks.gathered(with_overlap(returns_df, timeline, max_window_ms))
    sums_df = with_trailing_sums(
        overlapping_df, blocks, ["squared", "known"], lookbacks_ms
    )
    min_periods = {
        m: math.ceil(m * MINUTE_MS // SECOND_MS * min_coverage) for m in minutes
    }
    columns = {
        f"realized_vol_bps_{m}m": F.expr(
            f"IF(known_{m}m >= {min_periods[m]}, sqrt(squared_{m}m) * 10000, NULL)"
        )
        for m in minutes
    }
    volatility_df = sums_df.withColumns(columns).select(
        *INSTRUMENT_KEY, "bar_end", *columns
    )
    return Feed("volatility", volatility_df, list(columns), time="bar_end", tie=None)


def realized_volatility(
    quotes_df: DataFrame, minutes: Sequence[int] = HORIZONS_MIN
) -> DataFrame:
    """Compute realized volatility for each quote in one market, as of the last closed one-second bar."""
    joined_df = asof_join(
        quotes_df.select(*INSTRUMENT_ROW_COLUMNS),
        [volatility_feed(quotes_df, minutes)],
        BY_INSTRUMENT,
        dense=True,
    )
    return joined_df.select(*INSTRUMENT_ROW_COLUMNS, "volatility.*")


def rolling_sigma(
    quotes_df: DataFrame, window_size: int = 100, gamma: float = 0.1, kappa: float = 1.5
) -> DataFrame:
    """Compute the rolling ``sigma`` and the market maker's ``model_spread`` for each quote.

    ``sigma`` is the sample standard deviation of the mid price over ``window_size`` quotes. The spread follows
    Avellaneda and Stoikov (2008), with risk aversion ``gamma`` and order book liquidity ``kappa``.
    """
    stddev_df = with_rolling_columns(
        number_rows(quotes_df, BY_SERIES),
        SERIES_KEY,
        lambda window: {
            "sigma": F.stddev_samp("mid_price").over(
                window.rowsBetween(1 - window_size, 0)
            )
        },
        before=window_size - 1,
    )
    sigma_sql = f"CASE WHEN {ROW_NO_COLUMN} < {window_size - 1} THEN {WARMUP_SIGMA}D WHEN sigma > 0 THEN sigma ELSE {FLAT_SIGMA}D END"
    liquidity_term = 2 / gamma * math.log1p(gamma / kappa)
    return stddev_df.selectExpr(
        *SERIES_ROW_COLUMNS, f"{sigma_sql} AS sigma"
    ).withColumn("model_spread", F.col("sigma") * gamma + liquidity_term)


def rolling_hour_stats(quotes_df: DataFrame, zscore_rows: int = 100) -> DataFrame:
    """Compute trailing one-hour statistics of the best bid for each quote in one market.

    Returns the mean, variance, standard deviation and coefficient of variation (CV, in percent). ``cv_zscore`` is the
    z-score of the CV over the last ``zscore_rows`` quotes. It is null until that window is full, and when the CV is
    nearly constant.
    """
    moments_df = with_window_moments(
        quotes_df, BY_INSTRUMENT, "best_bid", HOUR_MS
    ).selectExpr(
        *INSTRUMENT_ROW_COLUMNS,
        "mean AS mean_1h",
        "variance AS variance_1h",
        "sqrt(variance) AS std_1h",
        "sqrt(variance) / mean * 100 AS cv_1h",
    )

    def build_cv_stats(window):
        frame = window.rowsBetween(1 - zscore_rows, 0)
        return {
            "cv_mean": F.avg("cv_1h").over(frame),
            "cv_std": F.stddev_pop("cv_1h").over(frame),
        }

    moments_df, counts = materialize_with_counts(moments_df, rows="true")
    numbered_df = number_rows(moments_df, BY_INSTRUMENT)
    cv_stats_df = with_rolling_columns(
        numbered_df,
        INSTRUMENT_KEY,
        build_cv_stats,
        before=zscore_rows - 1,
        row_count=counts["rows"],
    )
    return cv_stats_df.selectExpr(
        *moments_df.columns,
        f"IF({ROW_NO_COLUMN} >= {zscore_rows - 1} AND cv_std >= 1e-9, (cv_1h - cv_mean) / cv_std, NULL) AS cv_zscore",
    )
