"""Tests for normalizing payloads, messages and archive lines. All inputs are synthetic, many deliberately malformed."""

import json
import zipfile

import pytest

from tests.builders import (
    BTC,
    DAY,
    MIDNIGHT_MS,
    add_parquet_file,
    make_archive_lines,
    book,
    collect_dicts,
    feed_row,
    make_df,
    make_message,
    trade,
)
from tickloom.functions import parsing
from tickloom.ingest import archives, payloads
from tickloom.ingest.messages import decode_messages, encode_payloads
from tickloom.plans.ingest import rejected_payloads, retained_messages, trade_gap_repair
from tickloom.sources.zip_archives import open_archives

RECEIVED_MS = 999


def make_payload_rows(channel, cases):
    return [
        {
            "payload_id": payload_id,
            "exchange_id": market.split()[0],
            "symbol": "BTC/USDT",
            "mkt_type": market.split()[1],
            "channel": channel,
            "local_timestamp": RECEIVED_MS,
            "payload": (
                body if body is None or isinstance(body, str) else json.dumps(body)
            ),
        }
        for payload_id, (market, body, _) in enumerate(cases)
    ]


def check_payload_cases(spark, validate, channel, cases):
    """Check each ``(market, payload, expected reject reason)`` case and return the accepted records."""
    validated_df = validate(
        make_df(spark, "venue_payloads", make_payload_rows(channel, cases))
    )
    assert [
        row["reject_reason"] for row in collect_dicts(validated_df, "payload_id")
    ] == [reason for *_, reason in cases]
    return collect_dicts(payloads.accepted_records(validated_df), "payload_id")


@pytest.mark.parametrize(
    ("read", "cases"),
    [
        (
            parsing.number,
            {
                "1.5": 1.5,
                "-2e3": -2000,
                ".5": 0.5,
                "": None,
                "1,5": None,
                "1d": None,
                "NaN": None,
                "1e999": None,
            },
        ),
        (
            parsing.integer,
            {"007": 7, "-3": -3, "3.0": None, " 3": None, "9" * 20: None},
        ),
        (
            parsing.whole_number,
            {
                "5": 5,
                "5.0": 5,
                "1.7E12": 17 * 10**11,
                "5.5": None,
                "true": None,
                "9" * 20: None,
            },
        ),
        (
            lambda text: parsing.json_numbers("document", ""),
            {
                "[]": [],
                '[1, "2.5", 3e1]': [1, 2.5, 30],
                '["1,5"]': None,
                "[1, null]": None,
                "[true]": None,
            }
            | {
                '"[1]"': None,
                "[[1]]": None,
                '[""]': None,
                '["1e999"]': None,
                "[1] x": None,
                "[1][2]": None,
                "[1": None,
            },
        ),
    ],
)
def test_parsers_accept_only_valid_values(spark, read, cases):
    text_df = parsing.with_json_document(
        make_df(spark, "text STRING", ({"text": text} for text in cases)), "text"
    )
    assert {
        row["text"]: row["value"]
        for row in collect_dicts(text_df.selectExpr("text", f"{read('text')} AS value"))
    } == cases


def test_validates_order_book_payloads(spark):
    sides = {"bids": [[10, "1.5", 7]], "asks": [[11, 2]]}
    deep_asks = [[100 + level, 1] for level in range(20)] + [["n/a", 1]]
    records = check_payload_cases(
        spark,
        payloads.judge_books,
        "orderbook",
        [
            (
                "basalt spot",
                {**sides, "asks": deep_asks, "nonce": "7", "timestamp": None},
                None,
            ),
            ("karst spot", {**sides, "nonce": "n/a", "timestamp": 5}, None),
            ("karst swap", {**sides, "bids": []}, None),
            ("karst spot", {**sides, "bids": []}, "bad_top_of_book"),
            ("karst swap", {**sides, "nonce": "n/a"}, "bad_nonce"),
            ("opal swap", {**sides, "Nonce": 1}, "bad_nonce"),
            ("opal swap", {**sides, "nonce": 1, "timestamp": 1.5}, "bad_timestamp"),
            ("opal swap", {**sides, "nonce": 1, "bids": [[10]]}, "bad_bid_volumes"),
            (
                "opal swap",
                {**sides, "nonce": 1, "asks": [[11, 1], [None, 1]]},
                "bad_ask_prices",
            ),
            ("opal swap", {**sides, "nonce": 1, "asks": "n/a"}, "bad_ask_prices"),
            ("opal swap", '{"bids": [], "asks": [], "nonce": 1', "bad_json"),
            ("opal swap", [], "bad_json"),
            ("opal swap", None, "bad_json"),
        ],
    )
    summary = [
        (row["timestamp"], row["nonce"], row["bid_volume"], len(row["ask_prices"]))
        for row in records
    ]
    assert summary == [
        (RECEIVED_MS, 7, 1.5, 20),
        (5, 0, 1.5, 1),
        (RECEIVED_MS, 0, None, 1),
    ]


def test_validates_trade_payloads(spark):
    valid_trade = {"id": 12, "side": "", "price": "10", "amount": 1, "info": {"seq": 4}}
    padding = {"price": 10, "amount": 0}
    records = check_payload_cases(
        spark,
        payloads.judge_trades,
        "trades",
        [
            ("basalt swap", [padding, valid_trade], None),
            ("karst swap", [{**valid_trade, "id": "a-b"}], None),
            ("opal swap", [{**valid_trade, **padding}], None),
            ("opal swap", [], None),
            ("opal swap", [valid_trade, padding], "bad_trade_id"),
            ("basalt spot", [{**valid_trade, "id": "a-b"}], "bad_trade_id"),
            ("basalt swap", [{**valid_trade, "price": None, "amount": 0}], "bad_price"),
            ("basalt swap", [valid_trade, None], "bad_trade_id"),
            ("basalt swap", valid_trade, "bad_json"),
        ],
    )
    summary = [
        (row["item_no"], row["trade_id"], row["trade_sequence"], row["amount"])
        for row in records
    ]
    assert summary == [(1, "12", 0, 1), (0, "a-b", 4, 1), (0, "12", None, 0)]


def test_one_invalid_value_rejects_all_feeds_of_a_derivatives_payload(spark):
    mark_payload = {"markPrice": 10, "indexPrice": 11, "info": {"r": "0.01", "T": 8}}
    records = check_payload_cases(
        spark,
        payloads.judge_derivatives,
        "mark_price",
        [
            ("basalt swap", mark_payload, None),
            ("opal swap", {"markPrice": 10}, None),
            ("opal swap", {"markPrice": 10, "indexPrice": "n/a"}, "bad_index_price"),
            ("basalt swap", {**mark_payload, "indexPrice": None}, "bad_index_price"),
            (
                "basalt swap",
                {**mark_payload, "info": {"r": "0.01", "t": 8}},
                "bad_next_funding_rate_timestamp",
            ),
        ],
    )
    summary = [
        (row["feed"], row["index_price"], row["funding_rate"]) for row in records
    ]
    assert summary == [
        ("mark_price", 11, None),
        ("funding_rate", None, 0.01),
        ("mark_price", 0, None),
    ]


def test_liquidation_fields_are_case_sensitive(spark):
    info = {"s": "BTCUSDT", "f": "IOC", "q": "-1", "p": "10", "X": "FILLED", "T": 5}
    cases = [
        ("basalt swap", [{"info": {**info, "S": "SELL"}}], None),
        ("basalt swap", [{"info": info}], "bad_side"),
    ]
    [record] = check_payload_cases(
        spark, payloads.judge_liquidations, "liquidations", cases
    )
    assert (record["side"], record["amount"], record["timestamp"]) == ("SELL", -1, 5)


def test_rejected_payloads_of_all_channels_are_reported_unchanged(spark, tmp_path):
    bodies = {
        "orderbook": "pong",
        "trades": "[]",
        "ticker": "{}",
        "liquidations": "[{}]",
        "heartbeat": "{}",
    }
    rows = [
        make_payload_rows(channel, [("karst swap", body, None)])[0]
        for channel, body in bodies.items()
    ]
    make_df(spark, "venue_payloads", rows).write.parquet(
        str(tmp_path / "venue_payloads.parquet")
    )
    actual = {
        row["channel"]: (row["payload"], row["reject_reason"])
        for row in collect_dicts(rejected_payloads(spark, tmp_path))
    }
    assert actual == {
        "orderbook": ("pong", "bad_json"),
        "ticker": ("{}", "bad_mark_price"),
        "liquidations": ("[{}]", "bad_timestamp"),
        "heartbeat": ("{}", "bad_channel"),
    }


def test_message_round_trip_preserves_exact_values(spark):
    edge_case_trade = {
        "id": "007",
        "side": '买"\\',
        "price": 0.1 + 0.2,
        "amount": 1e-300,
        "timestamp": 2**53 + 1,
    }
    cases = [
        ("opal spot", [edge_case_trade], None),
        ("opal swap", [edge_case_trade], None),
        ("opal swap", "pong", "bad_json"),
    ]
    encoded_df = encode_payloads(
        make_df(spark, "venue_payloads", make_payload_rows("trades", cases))
    )
    published_df = encoded_df.selectExpr(
        "payload_id", "timestamp(NULL) AS published_at", "inline(messages)"
    )
    actual = collect_dicts(
        decode_messages(published_df.drop("timestamp")), "payload_id"
    )
    assert [(row["stream_key"], row["status"], row["trade_id"]) for row in actual] == [
        ("md:opal:spot:BTC-USDT:trades", "ok", "7"),
        ("md:opal:swap:BTC-USDT:trades", "ok", "007"),
    ]
    assert all(
        row[name] == edge_case_trade[name]
        for row in actual
        for name in ("side", "price", "amount", "timestamp")
    )


def test_messages_get_the_first_matching_status(spark):
    valid_message = make_message(0, "trades", trade(1, 5))
    cases = [
        (
            make_message(
                0,
                "trades",
                trade(1, "5", mkt_type="spot", trade_id="007", local_timestamp=None),
            ),
            "ok",
            None,
        ),
        (
            make_message(0, "orderbook", book(1, 5, bid_prices=[], ask_prices=["1.5"])),
            "ok",
            None,
        ),
        ({**valid_message, "stream_key": "md:heartbeat"}, "bad_key", None),
        (
            {
                **valid_message,
                "stream_key": "md:basalt:spot:BTC-USDT:mark_price",
                "data": None,
            },
            "unknown_feed",
            None,
        ),
        ({**valid_message, "data": valid_message["data"][:-1]}, "bad_json", None),
        ({**valid_message, "data": valid_message["data"] * 2}, "bad_json", None),
        ({**valid_message, "data": "[]"}, "bad_json", None),
        (
            make_message(0, "trades", trade(1, 5, side=None, price=None, amount="")),
            "missing_field",
            "price",
        ),
        (
            make_message(0, "mark_price", feed_row(1, 5, Mark_Price=1, index_price=1)),
            "missing_field",
            "mark_price",
        ),
        (
            make_message(
                0, "trades", trade(1, 5.5, local_timestamp=5, trade_sequence="n/a")
            ),
            "bad_type",
            "timestamp",
        ),
        (
            make_message(0, "trades", trade(1, 5, mkt_type="spot", trade_id="a-b")),
            "bad_type",
            "trade_id",
        ),
        (
            make_message(0, "trades", trade(1, 5, side=1, price=True)),
            "bad_type",
            "price",
        ),
        (
            make_message(0, "orderbook", book(1, 5, bid_volumes=[1, None])),
            "bad_type",
            "bid_volumes",
        ),
    ]
    messages_df = make_df(
        spark,
        "stream_messages",
        ({**row, "msg_id": n} for n, (row, *_) in enumerate(cases)),
    )
    actual = collect_dicts(decode_messages(messages_df), "msg_id")
    assert [(row["status"], row["bad_field"]) for row in actual] == [
        tuple(expected) for _, *expected in cases
    ]
    assert (
        actual[0]["trade_id"],
        actual[0]["timestamp"],
        actual[0]["local_timestamp"],
    ) == ("7", 5, MIDNIGHT_MS)


def test_parses_both_trade_file_layouts(spark):
    maker_flag_lines = [
        "id,price,qty,cost,time,maker",
        "1,10,2,20,1704067200123456,False",
        "2,10,2,20,1704067200123",
        "",
        "3,10,0,0,1,true",
    ]
    side_column_lines = [
        "BTC-USDT,4,,10,2,7",
        "BTC-USDT,x,buy,10,2,7",
        "BTC-USDT,5,buy",
    ]
    lines_df = make_df(
        spark,
        "archive_lines",
        make_archive_lines(maker_flag_lines)
        + make_archive_lines(side_column_lines, 10, exchange_id="opal"),
    )
    actual = [
        (row["trade_id"], row["timestamp"], row["side"])
        for row in collect_dicts(archives.archived_trades(lines_df), "line_id")
    ]
    assert actual == [
        ("1", 1704067200123, "buy"),
        ("2", 1704067200123, "sell"),
        ("4", 7, None),
    ]


def test_paged_trades_are_filtered_to_archive_date_and_deduplicated(spark):
    def make_page(*trades):
        rows = [
            [price, "1", MIDNIGHT_MS / 1_000 + seconds, side, "l", "", trade_id]
            for trade_id, seconds, price, side in trades
        ]
        return json.dumps({"result": {"last": "1", "ZPAIR": rows, "APAIR": []}})

    pages = [
        make_page(
            (1, -0.001, "5", "b"),
            (2, 0.0, "5", "s"),
            (3, 1.0006, "5", "b"),
            (3, 2.0, "6", "b"),
            (4, 3.0, "5", ""),
        ),
        make_page((3, 1.0, "7", "b"), (5, 86_400.0, "5", "b")),
        make_page((6, 1.0, "5", "b"))[:-2],
        '{"error": ["rate limit"]}',
    ]
    lines_df = make_df(
        spark,
        "archive_lines",
        make_archive_lines(pages, exchange_id="karst", mkt_type="spot", kind="pages"),
    )
    actual = collect_dicts(archives.paged_trades(lines_df), "trade_id")
    assert [
        (row["trade_id"], row["timestamp"] - MIDNIGHT_MS, row["price"])
        for row in actual
    ] == [("2", 0, 5), ("3", 1_001, 5)]


def test_open_archives_returns_all_lines_in_order(spark, tmp_path):
    lines = [
        "id,price,qty,cost,time,maker",
        "",
        *(f"{n},10,2,20,{n},true" for n in range(25_000)),
    ]
    partition_dir = (
        tmp_path
        / f"archives/exchange_id=basalt/mkt_type=swap/symbol=BTC%2FUSDT/kind=trades/archive_date={DAY}"
    )
    partition_dir.mkdir(parents=True)
    assert open_archives(spark, str(tmp_path)).count() == 0
    with zipfile.ZipFile(
        partition_dir / "day.zip", "w", zipfile.ZIP_DEFLATED
    ) as zip_file:
        zip_file.writestr("day.csv", "\r\n".join(lines))
    actual = collect_dicts(open_archives(spark, str(tmp_path)), "line_id")
    assert [(row["line_no"], row["line"]) for row in actual] == list(
        enumerate(lines, 1)
    )
    assert (
        actual[0].items()
        >= {**BTC, "archive_date": DAY, "file_name": "day.csv"}.items()
    )
    assert trade_gap_repair(spark, str(tmp_path)).count() == 25_000


def test_deduplication_keeps_trade_from_earliest_archive_regardless_of_file_size(
    spark, tmp_path
):
    series_dir = (
        tmp_path
        / "archives/exchange_id=basalt/mkt_type=swap/symbol=BTC%2FUSDT/kind=trades"
    )
    archive_specs = [
        ("2025-03-03", "b", 500, "12"),
        ("2025-03-03", "a", 0, "1"),
        ("2025-03-04", "a", 50_000, "123"),
    ]
    for price, (day, name, padding, trade_ids) in enumerate(archive_specs, 1):
        (series_dir / f"archive_date={day}").mkdir(parents=True, exist_ok=True)
        with zipfile.ZipFile(
            series_dir / f"archive_date={day}/{price}.zip", "w"
        ) as zip_file:
            zip_file.writestr(
                f"{name}.csv",
                "".join(f"{n},{price},1,1,1,true\n" for n in trade_ids) + "x" * padding,
            )
    assert [
        row["price"]
        for row in collect_dicts(trade_gap_repair(spark, str(tmp_path)), "trade_id")
    ] == [2, 1, 3]


def test_file_summary_counts_all_lines_but_sums_only_valid_trades(spark):
    lines = make_archive_lines(
        [
            "id,price",
            "1,10,2,20,7,true",
            "1,10,2,20,7,true",
            "2,10,0.5,5,3,true",
            "3,0,9,0,1,true",
            "",
        ]
    )
    summary_df = archives.trade_file_summary(
        make_df(spark, "archive_lines", lines + make_archive_lines(["cut,"], 100))
    )
    assert [tuple(row.values()) for row in collect_dicts(summary_df, "file_name")] == [
        ("file-1.csv", 6, 3, 3, 7, 4.5),
        ("file-100.csv", 1, 0, None, None, None),
    ]


def test_retention_limit_keeps_highest_distinct_ids_per_stream_key(spark, tmp_path):
    messages = [make_message(n, "trades", trade(0, 0)) for n in (5, 9, 9, 1, 7)] + [
        make_message(2, "orderbook", book(0, 0))
    ]
    add_parquet_file(tmp_path, "stream_messages", messages)
    retained = collect_dicts(retained_messages(spark, str(tmp_path), max_length=2))
    assert {row["msg_id"]: row["recency"] for row in retained} == {9: 1, 7: 2, 2: 1}
