"""Backtests of the threshold sets selected by the sweep. They reuse the sweep's data, so results are in-sample."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.features.quotes import INSTRUMENT_ROW_COLUMNS
from tickloom.operators.chain import greedy_chain
from tickloom.operators.relational import lookup_join
from tickloom.operators.timeline import ROW_NO_COLUMN, Timeline
from tickloom.research.exits import PAUSE_MS, backtest_report, mid_price_exits
from tickloom.research.signals import LONG_THRESHOLDS
from tickloom.schemas import INSTRUMENT_KEY
from tickloom.session import materialize, materialize_with_counts

CANDIDATE_KEY = (*INSTRUMENT_KEY, "horizon_ms", "place")


def backtest_candidates(
    quotes: DataFrame, sweep_results: DataFrame, cooldown_ms: int = PAUSE_MS
) -> DataFrame:
    """Return the raw thresholds, ``signal_count`` and report of non-overlapping trades for each ``horizon_sweep`` row.

    ``quotes`` must be materialized and contain every row-numbered quote with its mid price and features. An entry's
    exit does not depend on the candidate that signalled it, so it is computed once for all candidates. A candidate
    without trades has zero counts and totals.
    """
    threshold_cols = [f"{feature}_raw" for feature, _, _ in LONG_THRESHOLDS]
    candidates, counts = materialize_with_counts(
        sweep_results.select(*CANDIDATE_KEY, *threshold_cols), rows="true"
    )
    entry_condition = " AND ".join(
        f"{feature} {comparison} {feature}_raw"
        for feature, comparison, _ in LONG_THRESHOLDS
    )
    entry_cols = [*INSTRUMENT_ROW_COLUMNS, ROW_NO_COLUMN, "mid_price"]
    candidate_quotes = lookup_join(
        quotes, candidates, INSTRUMENT_KEY, table_rows=counts["rows"]
    )
    signals = materialize(
        candidate_quotes.filter(entry_condition).select(
            *entry_cols, "horizon_ms", "place"
        )
    )

    exits = mid_price_exits(signals.select(*entry_cols).distinct(), quotes)
    exits = materialize(
        signals.select("seq", "horizon_ms", "place").join(exits.hint("merge"), "seq")
    )
    selected_entries = greedy_chain(
        exits, Timeline(CANDIDATE_KEY), F.col("exit_timestamp") + cooldown_ms
    )
    trades = exits.filter("exit_timestamp IS NOT NULL").join(
        selected_entries.hint("merge"), ["seq", *CANDIDATE_KEY], "left_semi"
    )

    signal_counts = signals.groupBy(*CANDIDATE_KEY).agg(
        F.expr("count(*) AS signal_count")
    )
    results = signal_counts.join(
        backtest_report(trades, CANDIDATE_KEY), list(CANDIDATE_KEY), "left"
    )
    zero_fill_cols = [
        name
        for name in results.columns
        if name.endswith("_count") or name.startswith("total_")
    ]
    return candidates.join(results, list(CANDIDATE_KEY), "left").fillna(
        0, zero_fill_cols
    )
