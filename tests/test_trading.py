"""Tests for journals, accounts and risk. Log lines and accounts are synthetic; some lines are deliberately malformed."""

import pytest

from tests.builders import (
    DAY,
    MIDNIGHT_MS,
    book,
    make_trade_close_line,
    collect_dicts,
    make_df,
    make_snapshot,
)
from tickloom import cli
from tickloom.features.quotes import extract_quotes
from tickloom.functions.time import DAY_MS, HOUR_MS, MINUTE_MS
from tickloom.plans.catalog import JOBS
from tickloom.trading.accounts import (
    flatten_snapshots,
    extract_signals,
    with_required_margin,
)
from tickloom.trading.risk import daily_risk_ledger, drawdown_breaker, with_floor_status
from tickloom.trading.screens import screen_signals, screen_signals_by_account

CLOSES_SCHEMA = "line_id BIGINT, account_id BIGINT, symbol STRING, ts BIGINT, reason STRING, pnl_usd DOUBLE, pnl_bps DOUBLE"
NOON_MS = MIDNIGHT_MS + 12 * HOUR_MS


def test_report_command_reads_plain_log_files(spark, tmp_path, capsys):
    log_dir = tmp_path / "logs" / "account_id=7" / "exchange_id=basalt"
    log_dir.mkdir(parents=True)
    (log_dir / "bot-1.log").write_text(
        "\n".join(
            make_trade_close_line(NOON_MS + 100 - n, reason="early") for n in range(12)
        )
    )
    (log_dir / "bot-2.log").write_text(
        "\n".join(
            [
                "heartbeat",
                make_trade_close_line(NOON_MS, pnl_usd=0),
                make_trade_close_line(NOON_MS - 1),
            ]
        )
    )
    options = [
        "--start-ms",
        f"{DAY}T12:00",
        "--output",
        str(tmp_path / "out"),
        "--save",
        str(tmp_path / "report"),
    ]
    cli.main(["journal_trade_report", str(tmp_path / "logs"), *options])

    [report] = collect_dicts(spark.read.parquet(str(tmp_path / "report")))
    assert (report["account_id"], report["closed_trades"], report["win_rate_pct"]) == (
        7,
        13,
        pytest.approx(1_200 / 13),
    )
    latest_closes = collect_dicts(
        spark.read.parquet(str(tmp_path / "out" / "latest_closes")), "recency"
    )
    assert [row["ts"] - NOON_MS for row in latest_closes] == [0, *range(89, 98)]
    assert "unknown" in capsys.readouterr().out


def test_every_job_has_a_cli_subcommand():
    usage = cli.build_parser().format_help()
    assert all(name in usage for name in JOBS)


def test_position_deduplication_keeps_first_entry_per_symbol_even_if_flat(spark):
    positions = [
        None,
        {"notional": 9.0},
        {"symbol": "A/B"},
        {"symbol": "A/B", "notional": 9.0},
        {"symbol": "eth/B", "notional": -50.0},
    ]
    snapshots = make_df(
        spark,
        "account_snapshots",
        [make_snapshot(1, 0, 10.0, positions=positions), make_snapshot(2, 0, None)],
    )
    assert [
        row["position_no"]
        for row in collect_dicts(flatten_snapshots(snapshots), "position_no")
    ] == [-1, 2, 4]
    margins = collect_dicts(with_required_margin(snapshots), "snapshot_id")
    assert [
        (row["position_count"], row["required_margin"], row["over_limit"])
        for row in margins
    ] == [(2, 10, False), (0, 0, None)]


def test_risk_day_starts_at_0030_and_breach_is_permanent(spark):
    day_start_ms = MIDNIGHT_MS + 30 * MINUTE_MS
    history = [
        (day_start_ms - 1, 95_000.0, 90_000.0, "ok"),
        (day_start_ms, None, 200_000.0, "invalid"),
        (day_start_ms, 102_101.0, 105_000.0, "ok"),
        (day_start_ms + 1, 102_100.0, 1.0, "buffer"),
        (day_start_ms + 5 * HOUR_MS, 101_850.0, 1.0, "breached"),
        (day_start_ms + 9 * DAY_MS, 110_000.0, 100_000.0, "breached"),
    ]
    snapshots = make_df(
        spark,
        "account_snapshots",
        (make_snapshot(n, *fields) for n, (*fields, _) in enumerate(history)),
    )
    assert [
        row["status"]
        for row in collect_dicts(with_floor_status(snapshots), "snapshot_id")
    ] == [status for *_, status in history]


def test_drawdown_breaker_trips_strictly_above_limit_and_stays_tripped(spark):
    returns = [-100.0, 200.0, -350.0, -0.5, 900.0]
    closes = make_df(
        spark,
        CLOSES_SCHEMA,
        (
            {"line_id": n, "account_id": 1, "ts": n * DAY_MS, "pnl_bps": bps}
            for n, bps in enumerate(returns)
        ),
    )
    actual = [
        (row["drawdown_bps"], row["halted"])
        for row in collect_dicts(drawdown_breaker(closes), "ts")
    ]
    assert actual == [(100, False), (0, False), (350, False), (350.5, True), (0, True)]


# Each scenario is (overrides to a passing signal, expected signal screen reason, expected account screen reason).
SCENARIOS = [
    ({}, "passed", "passed"),
    ({"quote_age": 3_001}, "stale", "stale"),
    ({"can_trade": False}, "trading_off", "trading_off"),
    ({"closes": [(2_999, "manual", 0.0)]}, "cooldown", "cooldown"),
    ({"closes": [(3_000, "manual", -500.0)]}, "daily_loss", "passed"),
    ({"closes": [(3_000, "stop_loss", 0.0)] * 5}, "stop_limit", "stop_limit"),
    ({"closes": [(DAY_MS, "stop_loss", -500.0)] * 5}, "passed", "passed"),
    ({"position": "long"}, "has_position", "has_position"),
    ({"position": "long", "action": "close", "equity": None}, "passed", "passed"),
    ({"action": "close"}, "passed", "no_position"),
    ({"action": None}, "passed", "bad_action"),
    ({"notional_usd": 2_501.0}, "bad_notional", "bad_notional"),
    ({"notional_usd": 0.0}, "passed", "bad_notional"),
    ({"mkt_type": "spot"}, "no_quote", "no_quote"),
    ({"ask": 99.0}, "passed", "no_quote"),
    ({"ask": 100.04}, "wide_spread", "wide_spread"),
    ({"expected_edge_bps": None}, "no_edge", "no_edge"),
    ({"snapshot_age": -1}, "passed", "no_account"),
    ({"snapshot_age": 3_001}, "passed", "account_stale"),
    ({"equity": None}, "passed", "invalid"),
    ({"equity": 97_000.0}, "passed", "breached"),
    ({"equity": 97_250.0}, "passed", "buffer"),
    ({"equity": 97_254.0}, "passed", "no_headroom"),
    ({"held_notional": 197_501.0}, "passed", "over_margin"),
]


def test_screens_return_expected_reason_for_each_scenario(spark):
    events, snapshots, books, closes = [], [], [], []
    for n, (overrides, *_) in enumerate(SCENARIOS):
        key_fields = {"account_id": n, "symbol": f"COIN{n}/USDT"}
        signal = {
            "action": "open",
            "notional_usd": 2_500.0,
            "expected_edge_bps": 23.0,
            "cost_bps": 16.0,
            **overrides,
        }
        events.append(
            {
                "event_id": n,
                **key_fields,
                "exchange_id": "basalt",
                "timestamp": NOON_MS,
                "kind": "signal",
                "sig": signal,
            }
        )
        position = {
            "symbol": f"COIN{n}/USDT:USDT",
            "side": overrides.get("position"),
            "notional": overrides.get("held_notional"),
        }
        state = {
            "account_id": n,
            "can_trade": overrides.get("can_trade"),
            "positions": [position],
        }
        snapshots.append(
            make_snapshot(
                n,
                NOON_MS - overrides.get("snapshot_age", 3_000),
                overrides.get("equity", 100_000.0),
                **state,
            )
        )
        book_fields = {
            "symbol": key_fields["symbol"],
            "ask": overrides.get("ask", 100.01),
            "mkt_type": overrides.get("mkt_type", "swap"),
        }
        books.append(
            book(n, NOON_MS - overrides.get("quote_age", 3_000), **book_fields)
        )
        for age_ms, reason, pnl in overrides.get("closes", []):
            closes.append(
                {
                    "line_id": len(closes),
                    **key_fields,
                    "ts": NOON_MS - age_ms,
                    "reason": reason,
                    "pnl_usd": pnl,
                }
            )
    state = (
        extract_signals(make_df(spark, "executor_events", events)),
        make_df(spark, "account_snapshots", snapshots),
        extract_quotes(make_df(spark, "orderbook", books), "spread_bps"),
        daily_risk_ledger(make_df(spark, CLOSES_SCHEMA, closes)),
    )
    for reason_index, screen in enumerate(
        [screen_signals, screen_signals_by_account], 1
    ):
        assert [row["reason"] for row in collect_dicts(screen(*state), "event_id")] == [
            scenario[reason_index] for scenario in SCENARIOS
        ]
