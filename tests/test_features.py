"""Hand-computed test cases for the feature definitions, and invariants shared by all features."""

import random

import pytest

from tests.builders import (
    MIDNIGHT_MS,
    add_parquet_file,
    book,
    collect_dicts,
    feed_row,
    make_df,
    make_message,
    trade,
)
from tickloom.features import live
from tickloom.features.alignment import basis_premium, interval_trades
from tickloom.features.bars import (
    order_flow_bars,
    trade_flow_bars,
    with_order_flow_steps,
)
from tickloom.features.flow import trailing_order_flow, trailing_trade_flow
from tickloom.features.quotes import extract_quotes, with_book_metrics, with_imbalances
from tickloom.features.taker import taker_features
from tickloom.features.volatility import realized_volatility, rolling_sigma
from tickloom.functions.book import TOP_COLUMNS
from tickloom.ingest.messages import valid_records
from tickloom.sources.store import Store


@pytest.fixture(scope="module")
def moving_quotes(spark):
    """Return quotes 500 ms apart, with order flow increments of +9, +4, -6, -11 and +1."""
    top_levels = [
        (10, 2, 12, 4),
        (11, 5, 13, 3),
        (11, 8, 13, 2),
        (11, 6, 12, 4),
        (9, 1, 11, 5),
        (9, 3, 11, 6),
    ]
    return extract_quotes(
        make_df(
            spark,
            "orderbook",
            (book(n, 500 * (n + 1), *level) for n, level in enumerate(top_levels)),
        ),
        *TOP_COLUMNS,
    )


def test_order_flow_across_bar_boundary_is_excluded(moving_quotes):
    actual = collect_dicts(
        order_flow_bars(with_order_flow_steps(moving_quotes, [1, 2]), [1, 2])
    )
    ofi_by_bar = {(row["width_s"], row["bar_end"]): row["ofi"] for row in actual}
    assert ofi_by_bar == {
        (1, 1_000): 9,
        (1, 2_000): -6,
        (1, 3_000): 1,
        (2, 2_000): 7,
        (2, 4_000): 1,
    }


def test_trailing_order_flow_requires_both_quotes_in_window(moving_quotes):
    assert [
        row["ofi_1s"]
        for row in collect_dicts(trailing_order_flow(moving_quotes), "seq")
    ] == [0, 9, 13, -2, -17, -10]


@pytest.mark.parametrize("part_rows", [2, 7, 1_000])
def test_offsetting_trades_with_decimal_amounts_net_to_exactly_zero(spark, part_rows):
    rng, trades = random.Random(2), []
    for start_ms in range(0, 50_000, 5_000):
        amount = round(rng.uniform(0.001, 5), 3)
        buy = (start_ms + 2_500, "buy", 61_234.56, amount)
        sell = (start_ms + 2_600, "sell", 61_234.56, amount)
        for fields in [(start_ms, "buy", 0.37, rng.random()), buy, sell]:
            trades.append(trade(len(trades), *fields))
    messages = make_df(
        spark,
        "stream_messages",
        (make_message(row["seq"], "trades", row) for row in trades),
    )
    batch_rows = collect_dicts(
        trailing_trade_flow(make_df(spark, "trades", trades)), "seq"
    )
    live_rows = collect_dicts(
        live.measure_lists(
            live.live_events(valid_records(messages)), part_rows=part_rows
        ),
        "msg_id",
    )
    assert [row["flow_1s"] for row in batch_rows[2::3] + live_rows[2::3]] == [0] * 20


def test_large_trade_does_not_reduce_precision_of_later_flows(spark):
    trades = make_df(
        spark,
        "trades",
        [trade(1, 0, amount=1.23456789e12), trade(2, 5_000, price=0.1, amount=0.3)],
    )
    assert collect_dicts(trailing_trade_flow(trades), "seq")[1][
        "flow_2s"
    ] == pytest.approx(0.03, abs=1e-15)


def test_bars_are_right_closed_and_unknown_sides_count_as_sells(spark):
    trades = [
        trade(1, 1_000, "buy", 10.0, 2.0),
        trade(2, 1_001, None, 11.0, 1.0),
        trade(3, 2_000, "BUY", 12.0, 3.0),
        trade(4, 2_500, "buy", 12.0, 0.0),
        trade(5, -1, "buy", 1.0, 1.0),
    ]
    bars = collect_dicts(
        trade_flow_bars(make_df(spark, "trades", trades), [1]), "bar_end"
    )
    summary = [
        (row["bar_end"], row["signed_turnover"], row["turnover"], row["trade_count"])
        for row in bars
    ]
    assert summary == [(0, 1, 1, 1), (1_000, 20, 20, 1), (2_000, -47, 47, 2)]


def test_malformed_books_return_nulls_without_raising(spark):
    books = [
        book(1, 0, bid_prices=[], bid_volumes=[]),
        book(2, 0, bid=-1.0, bid_volume=0.0, ask=1.0, ask_volume=0.0),
        book(3, 0, ask_prices=[101.0, None, 103.0], ask_volumes=[1.0, 2.0, None]),
    ]
    one_sided, zero_volume, null_levels = collect_dicts(
        with_imbalances(with_book_metrics(make_df(spark, "orderbook", books))), "seq"
    )
    assert (
        one_sided["mid_price"],
        one_sided["buy_impact_bps"],
        one_sided["obi_l5"],
    ) == (None, None, -1)
    assert (
        zero_volume["spread_bps"],
        zero_volume["obi_l1"],
        zero_volume["micro_price"],
    ) == (None, None, 0)
    assert (null_levels["sim_buy_price_avg"], null_levels["obi_l3"]) == (
        pytest.approx(101 / 3),
        -0.5,
    )


def test_mark_price_join_has_inclusive_100_ms_tolerance_and_does_not_skip_nulls(spark):
    swap_quotes = extract_quotes(
        make_df(spark, "orderbook", (book(ts, ts) for ts in (50, 100, 200, 201, 300))),
        "mid_price",
    )
    marks = [(1, 100, 1.0), (2, 100, 2.0), (3, 290, 3.0), (4, 300, None)]
    prices = make_df(
        spark,
        "mark_price",
        (feed_row(seq, ts, mark_price=price) for seq, ts, price in marks),
    )
    assert [
        row["mark_price"]
        for row in collect_dicts(basis_premium(swap_quotes, prices), "seq")
    ] == [None, 2, 2, None, None]


def test_boundary_trade_counts_in_all_adjacent_intervals(spark):
    books = make_df(
        spark,
        "orderbook",
        (book(seq, ts) for seq, ts in enumerate([0, 100, 100, 10**9, 10**9 + 5])),
    )
    trades = make_df(
        spark,
        "trades",
        [trade(1, -1), trade(2, 100, price=97.5), trade(3, 5 * 10**8, price=103.5)],
    )
    actual = collect_dicts(
        interval_trades(extract_quotes(books, "best_bid", "best_ask"), trades), "seq"
    )
    summary = [
        (row["trade_count"], row["bid_crossed"], row["ask_crossed"]) for row in actual
    ]
    assert summary == [
        (1, True, False),
        (1, True, False),
        (2, True, True),
        (0, False, False),
    ]


def test_constant_prices_have_zero_volatility_after_warmup(spark):
    flat_quotes = extract_quotes(
        make_df(
            spark,
            "orderbook",
            (book(n, n * 1_000, bid=0.1, ask=0.7) for n in range(101)),
        ),
        "mid_price",
    )
    volatility = [
        row["realized_vol_bps_1m"]
        for row in collect_dicts(realized_volatility(flat_quotes, [1]), "seq")
    ]
    assert volatility == [None] * 59 + [0] * 42
    assert [
        row["sigma"] for row in collect_dicts(rolling_sigma(flat_quotes), "seq")
    ] == [1.0] * 99 + [0.001] * 2


def test_features_have_no_lookahead_or_cross_instrument_leakage(spark, tmp_path):
    rng, seq = random.Random(1), iter(range(10**6))

    def write_feeds(start_ms: int, **instrument) -> None:
        def make_rows(make_row, **generators):
            return [
                make_row(
                    next(seq),
                    start_ms + rng.randrange(200) * 500,
                    **instrument,
                    **{k: generate() for k, generate in generators.items()},
                )
                for _ in range(400)
            ]

        def random_value() -> float:
            return rng.randint(1, 99) / 8

        def random_market() -> str:
            return rng.choice(["spot", "swap", "swap"])

        add_parquet_file(
            tmp_path,
            "orderbook",
            make_rows(
                book, mkt_type=random_market, bid=random_value, bid_volume=random_value
            ),
        )
        add_parquet_file(
            tmp_path,
            "trades",
            make_rows(trade, mkt_type=random_market, amount=random_value),
        )
        add_parquet_file(
            tmp_path, "mark_price", make_rows(feed_row, mark_price=random_value)
        )
        add_parquet_file(
            tmp_path,
            "open_interest",
            make_rows(feed_row, open_interest_amount=random_value),
        )

    write_feeds(MIDNIGHT_MS - 55_000)
    before = collect_dicts(taker_features(Store(spark, str(tmp_path))), "seq")
    write_feeds(MIDNIGHT_MS + 45_000)
    write_feeds(MIDNIGHT_MS - 55_000, exchange_id="opal")
    after = collect_dicts(taker_features(Store(spark, str(tmp_path))), "seq")
    assert after[: len(before)] == before
    assert any(row["return_bps_1m"] is not None for row in before)
