"""Boundary tests for rules and reports, using small synthetic inputs and hand-calculated expected values."""

import json
import math

import pytest

from tests.builders import (
    BTC,
    add_parquet_file,
    book,
    make_trade_close_line,
    collect_dicts,
    feed_row,
    path,
    make_snapshot,
    trade,
)
from tickloom.features.volatility import lagged_returns, rolling_hour_stats
from tickloom.plans import features, ingest, trading
from tickloom.research import labels
from tickloom.research.training import label_balance
from tickloom.research.tuning import backtest_candidates
from tickloom.schemas import FEEDS
from tickloom.trading.performance import equity_curve, performance_ratios


def values(df, columns: str) -> list:
    """Collect the space-separated ``columns`` as ``pytest.approx`` rows, sorted by the first two columns."""
    names = columns.split()
    return [
        pytest.approx([row[name] for name in names])
        for row in collect_dicts(df, *names[:2])
    ]


def test_maker_windows_warm_up_and_signals_require_all_thresholds_exceeded(
    spark, tmp_path
):
    for base_seq, symbol, side, open_interest in (
        (0, "UP", "buy", 8),
        (100, "DOWN", "sell", 8),
        (200, "FLAT", "sell", 5),
    ):
        swap, spot = {"symbol": symbol}, {"symbol": symbol, "mkt_type": "spot"}
        bid_volume, ask_volume = (9.0, 1.0) if side == "buy" else (1.0, 9.0)
        books = [
            book(base_seq + n, n * 1_000, 100.0, bid_volume, 101.0, ask_volume, **swap)
            for n in range(21)
        ]
        add_parquet_file(
            tmp_path,
            "orderbook",
            [
                *books,
                book(base_seq + 50, 1, 99.0, bid_volume, 100.0, ask_volume, **spot),
            ],
        )
        # Each quote matches a trade exactly 100 ms earlier, except the first, whose trade is 1 ms outside the tolerance.
        sizes = {-101: 3.0, **{n * 1_000 - 100: 3.0 for n in range(1, 20)}, 19_900: 3.5}
        trades = [
            trade(base_seq + n, ts, side, amount=sizes[ts], **swap)
            for n, ts in enumerate(sizes)
        ]
        add_parquet_file(
            tmp_path, "trades", [*trades, trade(base_seq + 50, 0, side, **spot)]
        )
        oi_updates = enumerate(
            [(0, 5.0), (2_000, None), (12_000, open_interest)], base_seq
        )
        add_parquet_file(
            tmp_path,
            "open_interest",
            [
                feed_row(n, ts, open_interest_amount=oi, **swap)
                for n, (ts, oi) in oi_updates
            ],
        )
        add_parquet_file(
            tmp_path,
            "mark_price",
            [feed_row(base_seq, 8_900, mark_price=100.0, **swap)],
        )

    actual = features.maker_features(spark, str(tmp_path))
    columns = "seq swap_ofi_1s spot_ofi_2s oi_momentum basis premium_discount signal_long signal_short"
    assert values(
        actual.filter("seq IN (0, 8, 9, 12, 19, 20, 119, 120, 220)"), columns
    ) == [
        [0, 0, None, 0, 0, None, 0, 0],
        [8, 0, None, 0, 1, None, 0, 0],
        [9, 27, None, 0, 1, 0.5, 0, 0],
        [12, 30, None, 3, 1, None, 0, 0],
        [19, 30, 20, 3, 1, None, 0, 0],
        [20, 30.5, 20, 3, 1, None, 1, 0],
        [119, -30, -20, 3, 1, None, 0, 0],
        [120, -30.5, -20, 3, 1, None, 0, -1],
        [220, -30.5, -20, 0, 1, None, 0, 0],
    ]


def test_alpha_combines_inputs_from_completed_bars_only(spark, tmp_path):
    spot_books = [
        book(seq, ts, 100.0, 3.0, 102.0, 1.0, mkt_type="spot")
        for seq, ts in enumerate([999, 1_000, 2_000])
    ]
    add_parquet_file(tmp_path, "orderbook", [*spot_books, book(9, 0, 105.0, ask=107.0)])
    trades = [
        trade(1, 1, amount=50.0),
        trade(2, 1, "sell", amount=2.0, mkt_type="spot"),
        trade(3, 1_001, amount=900.0),
    ]
    add_parquet_file(tmp_path, "trades", trades)
    actual = values(
        features.alpha_scores(spark, str(tmp_path)), "seq maker_alpha taker_alpha"
    )
    assert actual == [
        [0, None, None],
        [1, 1.5 + 1 + 0.5, 10 * (1 - 3 + 4)],
        [2, 10, 100],
    ]


def test_lagged_returns_use_time_offsets_and_forward_returns_use_row_offsets(spark):
    df = path(
        spark,
        timestamp=[0, 0, 59_999, 60_000, 10**9],
        mid_price=[50, 100, 110, 99, 198],
    )
    past_returns = values(
        lagged_returns(df, [1]).filter("seq >= 2"),
        "seq return_bps_1m abs_return_bps_1m",
    )
    assert past_returns == [[2, None, None], [3, -100, 100], [4, 10_000, 10_000]]
    forward_returns = values(
        labels.with_forward_returns(df, {"ahead": 200}), "seq ahead"
    )
    assert forward_returns == [[0, 12_000], [1, -100], [2, 8_000], [3, None], [4, None]]


def test_cv_zscore_requires_nonzero_variance(spark):
    actual = rolling_hour_stats(
        path(spark, best_bid=[100, 100, 100, 500]), zscore_rows=3
    ).filter("seq >= 2")
    assert values(actual, "seq cv_1h cv_zscore") == [
        [2, 0, None],
        [3, 50 * math.sqrt(3), math.sqrt(2)],
    ]


def test_equity_curve_and_performance_ratios(spark):
    holdings = path(spark, cash=[-100_000], inventory=[1_000])
    curve = equity_curve(path(spark, mid_price=[100, 110, 99, 99, 79.2]), holdings)
    assert values(curve.filter("seq = 2"), "equity peak_equity drawdown") == [
        [99_000, 110_000, 0.1]
    ]
    annualization_factor = math.sqrt(525_600)
    actual = values(
        performance_ratios(curve), "return_count sharpe sortino max_drawdown"
    )
    assert actual == [
        [
            4,
            -0.05 / math.sqrt(0.0125) * annualization_factor,
            -annualization_factor,
            0.28,
        ]
    ]
    assert (
        collect_dicts(performance_ratios(curve.filter("seq < 4")))[0]["sortino"] is None
    )


def test_soft_limits_breach_at_one_percent_daily_and_four_percent_total_loss(
    spark, tmp_path
):
    daily_loss_snapshots = [
        make_snapshot(n, n, equity) for n, equity in enumerate([99_251, 99_250, 99_000])
    ]
    total_loss_snapshots = [
        make_snapshot(n, n, 96_004.0 - n, 96_500.0, account_id=2) for n in (3, 4)
    ]
    add_parquet_file(
        tmp_path, "account_snapshots", daily_loss_snapshots + total_loss_snapshots
    )
    actual = collect_dicts(
        trading.soft_limit_monitor(spark, str(tmp_path)), "snapshot_id"
    )
    assert [row["status"] for row in actual] == [
        "ok",
        "buffer",
        "breached",
        "buffer",
        "breached",
    ]


def test_all_fills_are_recorded_but_deduplicated_for_order_matching(spark, tmp_path):
    def make_fill(fill_id: str, price: float, amount: float, fee: float | None) -> dict:
        details = {
            "id": fill_id,
            "order_id": "a",
            "price": price,
            "amount": amount,
            "fee": {"cost": fee},
        }
        return {"kind": "fill", "fill": details}

    order_events = [
        {"kind": "order", "ord": {"id": "a", "status": status, "amount": 4.0}}
        for status in ("open", "closed")
    ]
    events = [
        make_fill("x", 10.0, 1.0, 0.5),
        make_fill("x", 99.0, 1.0, 0.5),
        make_fill("y", 20.0, 3.0, None),
        *order_events,
    ]
    common = {"account_id": 1, "timestamp": 0}
    add_parquet_file(
        tmp_path,
        "executor_events",
        ({"event_id": n, **common, **event} for n, event in enumerate(events)),
    )
    recorded_fills = values(
        trading.record_fills(spark, str(tmp_path)), "event_id trade_id fee_cost"
    )
    assert recorded_fills == [[0, "x", 0.5], [1, "x", 0.5], [2, "y", None]]
    matched_orders = values(
        trading.order_fill_match(spark, str(tmp_path)),
        "status fill_count avg_fill_price fee_cost",
    )
    assert matched_orders == [["closed", 2, 17.5, 0.5]]


def test_exit_reason_counts_are_case_sensitive(spark, tmp_path):
    lines = [
        make_trade_close_line(n, reason=reason)
        for n, reason in enumerate(["stop_loss", "Stop_Loss", "stop_loss", None])
    ]
    add_parquet_file(
        tmp_path,
        "journal_lines",
        ({"line_id": n, "account_id": 1, "line": text} for n, text in enumerate(lines)),
    )
    actual = values(
        trading.exit_reason_counts(spark, str(tmp_path)), "reason closed_trades"
    )
    assert actual == [["Stop_Loss", 1], ["stop_loss", 2], ["unknown", 1]]


def test_feed_summary_compares_ids_numerically_and_unhealthy_gaps_exceed_timeout(
    spark, tmp_path
):
    for feed in FEEDS:
        add_parquet_file(tmp_path, feed, [])
    ts_by_id = {"9": 0, "10": 60_000, "x": 180_000, "-1": 300_001}
    add_parquet_file(
        tmp_path,
        "trades",
        [
            trade(n, ts_by_id[trade_id], trade_id=trade_id)
            for n, trade_id in enumerate(ts_by_id)
        ],
    )
    assert values(
        ingest.feed_summary(spark, str(tmp_path)), "row_count min_trade_id max_trade_id"
    ) == [[4, 9, 10]]
    gaps = values(ingest.feed_silence(spark, str(tmp_path)), "silence_ms unhealthy")
    assert gaps == [[120_000, False], [120_001, True]]


def test_label_balance_counts_purged_samples_only_in_overall_total(spark):
    samples = [("train", 1), ("train", 0), ("test", 0), ("purged", 1), ("active", 1)]
    df = spark.createDataFrame(samples, "split STRING, volatility_trigger INT")
    actual = values(label_balance(df), "scope row_count positive_ratio")
    assert actual == [["all", 5, 0.6], ["test", 1, 0], ["train", 2, 0.5]]


def test_acceleration_is_ratio_of_10s_to_120s_trade_rate(spark, tmp_path):
    add_parquet_file(tmp_path, "orderbook", [book(1, 119_999), book(2, 120_000)])
    add_parquet_file(
        tmp_path,
        "trades",
        [trade(n, ts) for n, ts in enumerate([1, 110_000, 110_001, 120_000])],
    )
    for feed in ("mark_price", "open_interest"):
        add_parquet_file(tmp_path, feed, [])
    actual = values(
        features.taker_features(spark, str(tmp_path)),
        "seq swap_trade_count_10s trade_count_acceleration",
    )
    assert actual == [[1, 1, None], [2, 2, (2 / 10) / (4 / 120)]]


def test_journal_enriches_fills_with_point_in_time_features(spark, tmp_path):
    add_parquet_file(tmp_path, "orderbook", [book(1, 10, 100.0, 3.0, 102.0, 1.0)])
    common = {
        "account_id": 1,
        "exchange_id": "basalt",
        "symbol": "BTC/USDT:USDT",
        "kind": "fill",
    }
    for ts, side in ((9, "buy"), (10, "sell")):
        details = {"id": side, "side": side, "price": 5.0, "amount": 2.0}
        add_parquet_file(
            tmp_path,
            "executor_events",
            [{**common, "event_id": ts, "timestamp": ts, "fill": details}],
        )
    assert values(
        trading.write_journal(spark, str(tmp_path)),
        "source_id tag qty mid_price_swap swap_obi_l1",
    ) == [
        [1, "FEATURE", None, 101, 0.5],
        [9, "TRADE_OPEN", 2, None, None],
        [10, "TRADE_CLOSE", 2, 101, 0.5],
    ]


def test_round_trip_pnl_under_three_cost_models(spark, tmp_path):
    lines = [
        '[TRADE_OPEN] {"ts": 1, "symbol": "BTC/USDT", "price": 100, "qty": 10}',
        make_trade_close_line(5, exit_price=101),
    ]
    add_parquet_file(
        tmp_path,
        "journal_lines",
        ({"line_id": n, "account_id": 1, "line": text} for n, text in enumerate(lines)),
    )
    actual = values(
        trading.trade_cost_models(spark, str(tmp_path)),
        "gross_bps cash_pnl_usd price_bps flat_bps",
    )
    assert actual == [[100, 10 - 1.005 - 0.6, (100.9798 / 100.02 - 1) * 10_000, 94]]


def test_open_interest_is_parsed_from_dedicated_and_ticker_channels(spark, tmp_path):
    info = {"funding_rate": 0, "next_funding_rate_time": 9, "openInterest": "8"}
    payloads = {
        ("basalt", "open_interest"): {
            "timestamp": 1,
            "baseVolume": 5,
            "openInterestAmount": 6,
        },
        ("karst", "ticker"): {
            "timestamp": 2,
            "markPrice": 1,
            "indexPrice": 1,
            "baseVolume": 7,
            "info": info,
        },
    }
    for n, ((venue, channel), payload) in enumerate(payloads.items()):
        message = {
            **BTC,
            "payload_id": n,
            "exchange_id": venue,
            "channel": channel,
            "payload": json.dumps(payload),
        }
        add_parquet_file(tmp_path, "venue_payloads", [message | {"local_timestamp": 3}])
    actual = ingest.normalize_derivatives(spark, str(tmp_path)).filter(
        "feed = 'open_interest'"
    )
    assert values(actual, "timestamp base_volume open_interest_amount") == [
        [1, 5, 6],
        [2, 7, 8],
    ]
