"""Jobs that label quotes, analyse features, and backtest entry and exit rules."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.features.alpha import alpha_scores
from tickloom.features.flow import pressure_features
from tickloom.features.maker import maker_features
from tickloom.features.quotes import (
    INSTRUMENT_ROW_COLUMNS,
    filter_market,
    materialize_quotes,
    extract_quotes,
)
from tickloom.features.study import short_horizon_features, drop_warmup_rows
from tickloom.features.volatility import rolling_hour_stats
from tickloom.operators import chain
from tickloom.operators.ranks import with_approx_mean_ranks, with_mean_ranks
from tickloom.operators.relational import filter_by_ids
from tickloom.operators.running import number_rows
from tickloom.operators.timeline import BY_INSTRUMENT, BY_SERIES, ROW_NO_COLUMN
from tickloom.research import buckets, exits, labels, signals, thresholds, tuning
from tickloom.research.buckets import LABEL
from tickloom.schemas import INSTRUMENT_KEY, SWAP
from tickloom.session import run_concurrently, materialize
from tickloom.sources.feeds import open_feeds
from tickloom.sources.scope import FULL_SCOPE, Scope
from tickloom.sources.store import Store
from tickloom.trading.orders import executions
from tickloom.trading.performance import compute_holdings

_ONE_SECOND_HORIZON = {LABEL: 1_000}
_RANK_COLUMNS = {feature: f"{feature}_q" for feature in thresholds.FEATURES}


def _swap_quotes(
    spark: SparkSession, data_dir: str, scope: Scope, *metrics: str
) -> DataFrame:
    return materialize_quotes(
        filter_market(open_feeds(spark, data_dir, scope).table("orderbook"), SWAP),
        *metrics,
    )


def _build_unlabelled_features(
    spark: SparkSession, data_dir: str, scope: Scope
) -> DataFrame:
    return drop_warmup_rows(short_horizon_features(open_feeds(spark, data_dir, scope)))


def _select_features_to_rank(
    spark: SparkSession, data_dir: str, scope: Scope, *identity: str
) -> DataFrame:
    return _build_unlabelled_features(spark, data_dir, scope).select(
        *identity, *thresholds.FEATURES
    )


def _build_labelled_features(
    spark: SparkSession, data_dir: str, scope: Scope, *features: str
) -> DataFrame:
    return materialize(
        study_features(spark, data_dir, scope).select(*INSTRUMENT_KEY, *features, LABEL)
    )


def forward_returns(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute forward mid price returns 10 to 50 quotes ahead for every swap quote."""
    numbered_quotes = number_rows(
        _swap_quotes(spark, data_dir, scope, "mid_price"), BY_INSTRUMENT
    )
    horizons = {
        f"forward_bps_{horizon // 1_000}s": horizon for horizon in labels.HORIZONS_MS
    }
    return labels.with_forward_returns(numbered_quotes, horizons).select(
        *INSTRUMENT_ROW_COLUMNS, *horizons
    )


def range_and_move_labels(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Label every swap quote with its trailing five-minute range and its largest move in the next five minutes."""
    books = filter_market(open_feeds(spark, data_dir, scope).table("orderbook"), SWAP)
    mid_prices = extract_quotes(books, "mid_price").drop("mkt_type")
    return labels.with_move_labels(
        mid_prices, timeline=BY_INSTRUMENT.checked(books)
    ).drop("mid_price")


def min_gap_sample(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = FULL_SCOPE,
    gap_ms: int = labels.SAMPLE_GAP_MS,
) -> DataFrame:
    """Downsample each order book series so that consecutive quotes are at least ``gap_ms`` apart."""
    sampled = chain.min_gap_sample(
        extract_quotes(open_feeds(spark, data_dir, scope).table("orderbook")),
        BY_SERIES,
        gap_ms,
    )
    return number_rows(materialize(sampled), BY_SERIES, "sample_no")


def forward_excursion(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute the best, worst and final net profit of a long held up to 15 minutes, for swap quotes a minute apart."""
    swap_quotes = _swap_quotes(spark, data_dir, scope, "best_bid", "best_ask")
    sampled = chain.min_gap_sample(swap_quotes, BY_INSTRUMENT, labels.SAMPLE_GAP_MS)
    entries = materialize(filter_by_ids(swap_quotes, sampled, "seq"))
    return labels.with_excursions(entries, swap_quotes).drop(
        "mkt_type", "best_bid", "best_ask"
    )


def study_features(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Build the feature table for the signal studies: imbalances, one- and two-second flows and a forward return."""
    return labels.with_forward_returns(
        _build_unlabelled_features(spark, data_dir, scope), _ONE_SECOND_HORIZON
    ).drop(ROW_NO_COLUMN)


def quantile_ranks(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute exact quantile ranks between 0 and 1 for eight study features within each instrument."""
    return with_mean_ranks(
        materialize(
            _select_features_to_rank(spark, data_dir, scope, *INSTRUMENT_ROW_COLUMNS)
        ),
        INSTRUMENT_KEY,
        _RANK_COLUMNS,
    )


def approx_quantile_ranks(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Approximate ``quantile_ranks`` to within 0.003, at a fraction of the cost."""
    features = materialize(
        _select_features_to_rank(spark, data_dir, scope, *INSTRUMENT_ROW_COLUMNS)
    )
    return with_approx_mean_ranks(features, INSTRUMENT_KEY, _RANK_COLUMNS)


def quantile_thresholds(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Convert rank thresholds into exact raw feature values that a live strategy can use."""
    return thresholds.raw_thresholds(
        materialize(_select_features_to_rank(spark, data_dir, scope, *INSTRUMENT_KEY))
    )


def approx_quantile_thresholds(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Approximate ``quantile_thresholds`` in a single pass, to within a rank error of 0.001."""
    return thresholds.approx_raw_thresholds(
        _select_features_to_rank(spark, data_dir, scope, *INSTRUMENT_KEY)
    )


def threshold_grid_search(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Score all 15,552 combinations of eight rank thresholds by the forward returns of the rows that pass them."""
    return thresholds.grid_search(
        _build_labelled_features(spark, data_dir, scope, *thresholds.FEATURES)
    )


def horizon_sweep(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the top five rank threshold combinations for each of five horizons, with their raw feature values."""
    return thresholds.horizon_sweep(_build_unlabelled_features(spark, data_dir, scope))


def imbalance_bucket_returns(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute the mean forward return per fixed-width bucket of top-of-book imbalance."""
    numbered_quotes = number_rows(
        _swap_quotes(spark, data_dir, scope, "mid_price", "obi_l1"), BY_INSTRUMENT
    )
    return buckets.imbalance_bucket_returns(
        labels.with_forward_returns(numbered_quotes, _ONE_SECOND_HORIZON)
    )


def decile_return_study(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute the mean forward return per decile of eight flow and imbalance features."""
    return buckets.quantile_bucket_returns(
        _build_labelled_features(spark, data_dir, scope, *buckets.DECILE_FEATURES)
    )


def two_factor_expectancy(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute and rank the expectancy of every combination of swap flow and imbalance quintiles."""
    study = buckets.TWO_FACTORS
    cell_stats = buckets.factor_expectancy(
        _build_labelled_features(spark, data_dir, scope, *study.factors), study
    )
    return cell_stats.select(
        *INSTRUMENT_KEY, *study.factors.values(), "place", *buckets.CELL_STATISTICS
    )


def four_factor_expectancy(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the top ten combinations of swap and spot flow and imbalance quintiles, net of trading costs."""
    study = buckets.FOUR_FACTORS
    cell_stats = buckets.factor_expectancy(
        _build_labelled_features(spark, data_dir, scope, *study.factors), study
    )
    return cell_stats.select(
        *INSTRUMENT_KEY, "place", *study.factors.values(), *buckets.CELL_STATISTICS
    )


def volatility_regime_study(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Derive each instrument's low- and high-volatility regime thresholds from one-hour rolling price variation."""
    return buckets.volatility_regimes(
        rolling_hour_stats(_swap_quotes(spark, data_dir, scope, "best_bid"))
    )


def threshold_signals(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the quotes at which all eight imbalance and flow features pass their fixed long-entry thresholds."""
    entries = signals.threshold_entries(
        _build_unlabelled_features(spark, data_dir, scope)
    )
    return entries.select(
        *INSTRUMENT_ROW_COLUMNS, "side", "mid_price", *thresholds.FEATURES
    )


def edge_signals(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Apply the live strategy's edge rule to historical data."""
    features = pressure_features(open_feeds(spark, data_dir, scope))
    return signals.edge_entries(features).drop(ROW_NO_COLUMN, "best_bid", "best_ask")


def momentum_entries(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Convert momentum flags into priced entries, skipping quotes with wide spreads."""
    return signals.momentum_entries(
        maker_features(open_feeds(spark, data_dir, scope))
    ).drop(ROW_NO_COLUMN)


def _compute_tradable_alpha_scores(
    spark: SparkSession, data_dir: str, scope: Scope
) -> DataFrame:
    holdings = compute_holdings(
        executions(Store(spark, data_dir).table("executor_events"))
    )
    return alpha_scores(
        open_feeds(spark, data_dir, scope),
        *signals.ALPHA_ENTRY_METRICS,
        holdings=holdings,
    )


def alpha_entry_signals(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the spot quotes at which taker or maker alpha signals a long or short entry."""
    return signals.alpha_entries(
        _compute_tradable_alpha_scores(spark, data_dir, scope)
    ).drop(ROW_NO_COLUMN)


def signal_stats(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compare the threshold, edge and momentum rules by the forward returns of their signals."""
    tables = open_feeds(spark, data_dir, scope)
    flag_columns = ["signal_long", "signal_short"]
    threshold_df, edge_df, momentum_df = run_concurrently(
        spark,
        lambda: materialize(
            threshold_signals(spark, data_dir, scope).select(*INSTRUMENT_ROW_COLUMNS)
        ),
        lambda: materialize(
            edge_signals(spark, data_dir, scope).select(*INSTRUMENT_ROW_COLUMNS)
        ),
        lambda: materialize(
            maker_features(tables).select(
                *INSTRUMENT_ROW_COLUMNS, ROW_NO_COLUMN, "mid_price", *flag_columns
            )
        ),
    )
    signals_by_rule = {
        "threshold": threshold_df,
        "edge": edge_df,
        "momentum_long": momentum_df.filter("signal_long = 1"),
        "momentum_short": momentum_df.filter("signal_short = -1"),
    }
    return signals.signal_stats(
        signals_by_rule,
        labels.with_forward_returns(momentum_df, _ONE_SECOND_HORIZON),
        LABEL,
    )


def _build_threshold_price_path(
    spark: SparkSession, data_dir: str, scope: Scope
) -> DataFrame:
    features = short_horizon_features(open_feeds(spark, data_dir, scope))
    return materialize(
        features.select(
            *INSTRUMENT_ROW_COLUMNS, ROW_NO_COLUMN, "mid_price", *thresholds.FEATURES
        )
    )


def first_touch_exits(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Find each threshold entry's exit: take-profit, stop-loss or timeout, whichever comes first."""
    price_path = _build_threshold_price_path(spark, data_dir, scope)
    return exits.mid_price_exits(signals.threshold_entries(price_path), price_path)


def cash_barrier_exits(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Find each edge signal's exit using the live bot's rule, based on profit net of fees and slippage."""
    price_path = materialize(pressure_features(open_feeds(spark, data_dir, scope)))
    return exits.cash_exits(signals.edge_entries(price_path), price_path)


def momentum_exits(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Find each momentum entry's exit: the first barrier hit or flow reversal, with no time limit."""
    price_path = materialize(maker_features(open_feeds(spark, data_dir, scope)))
    return exits.momentum_exits(signals.momentum_entries(price_path), price_path)


def alpha_exits(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Find each alpha entry's exit: the first cash barrier or, for taker longs, the quote where alpha has decayed."""
    price_path = materialize(_compute_tradable_alpha_scores(spark, data_dir, scope))
    return exits.alpha_exits(signals.alpha_entries(price_path), price_path)


def non_overlapping_trades(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Filter threshold entries to a sequence of non-overlapping trades, with cumulative net profit."""
    trades = exits.non_overlapping_trades(first_touch_exits(spark, data_dir, scope))
    return trades.select(
        *INSTRUMENT_ROW_COLUMNS,
        "trade_no",
        "exit_timestamp",
        "reason",
        "gross_bps",
        "net_bps",
        "total_net_bps",
    )


def backtest_report(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Report the win rate, gross and net returns and exit reasons of the non-overlapping trades, per instrument."""
    return exits.backtest_report(non_overlapping_trades(spark, data_dir, scope))


def tuned_backtest(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Backtest each threshold set from the horizon sweep on its own instrument, net of costs."""
    price_path = _build_threshold_price_path(spark, data_dir, scope)
    return tuning.backtest_candidates(
        price_path, thresholds.horizon_sweep(drop_warmup_rows(price_path))
    )
