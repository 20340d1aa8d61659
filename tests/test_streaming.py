"""Streaming jobs must produce the same final table regardless of batch boundaries or interruptions."""

import json
import random
import time
from operator import itemgetter

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import (
    MIDNIGHT_MS,
    add_parquet_file,
    book,
    collect_dicts,
    feed_row,
    make_message,
    trade,
)
from tests.compare import assert_same_rows, run_sql
from tests.live_model import expected_features, expected_signal_ids, random_messages
from tickloom.features import live
from tickloom.functions.time import DAY_MS, HOUR_MS
from tickloom.ingest.messages import valid_records
from tickloom.plans import features, sql, streaming
from tickloom.sources.batch_tables import AppendTable, SnapshotTable
from tickloom.sources.ingested import IngestedStore
from tickloom.sources.store import Store
from tickloom.streaming.bars import maintain_trade_bars, trade_bar_table
from tickloom.streaming.collector import Collector
from tickloom.streaming.equity_floor import extract_pruned_readings
from tickloom.streaming.loader import build_load_report
from tickloom.streaming.runner import StreamRunConfig


@pytest.fixture
def source(tmp_path):
    return tmp_path / "in"


@pytest.fixture
def deliver(spark, tmp_path, source, monkeypatch):
    """Rerun a job after each input batch. Interrupt the last run after a write to a ``stop_at`` table, then retry."""

    def run_job(job, *batches: dict[str, list[dict]], stop_at: str = ""):
        original_write = AppendTable.write

        def write_then_interrupt(table, *args):
            original_write(table, *args)
            if stop_at in table.root:
                raise InterruptedError("stopped on purpose")

        for batch in batches:
            for table, rows in batch.items():
                add_parquet_file(source, table, rows)
            if batch is batches[-1]:
                with monkeypatch.context() as patched, pytest.raises(
                    StreamingQueryException, match="on purpose"
                ):
                    patched.setattr(AppendTable, "write", write_then_interrupt)
                    job(spark, str(source), str(tmp_path / "out"))
            result_df = job(spark, str(source), str(tmp_path / "out"))
        return result_df

    return run_job


@pytest.fixture
def stated(source):
    return lambda query_name: run_sql(sql.build_query(query_name), source)


def in_three_deliveries(messages: list[dict]) -> list[dict]:
    """Split messages into three ordered batches, each shuffled internally, with recent and old redeliveries."""
    rng = random.Random(0)
    batch_size = len(messages) // 3
    batches = [
        messages[:batch_size],
        messages[batch_size - 20 : 2 * batch_size],
        messages[2 * batch_size :] + messages[::50],
    ]
    return [{"stream_messages": rng.sample(batch, len(batch))} for batch in batches]


def in_disorder(messages: list[dict]) -> list[dict]:
    """Build batches with duplicates and late messages from a recent range, then the start, then a replayed range."""
    first, second, third = (
        messages[n * len(messages) // 3 : (n + 1) * len(messages) // 3]
        for n in range(3)
    )
    batches = [
        first[::2],
        second[::2],
        second[1::2] + third[::2],
        first[1::2] + first[:9],
        third[::-1],
    ]
    return [{"stream_messages": batch} for batch in batches]


def in_reverse(messages: list[dict]) -> list[dict]:
    return in_three_deliveries(messages)[::-1]


def without_publication_time(rows: list[dict]) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name != "published_ms"}
        for row in rows
    ]


def test_trade_bars_include_trades_arriving_days_late(deliver, stated):
    initial_trades = [
        trade(1, MIDNIGHT_MS),
        trade(2, MIDNIGHT_MS + 1, None),
        trade(3, MIDNIGHT_MS + 3 * DAY_MS),
    ]
    late_trades = [
        trade(4, MIDNIGHT_MS - 9_999, amount=2.0),
        trade(5, MIDNIGHT_MS, price=None),
    ]
    bars_df = deliver(
        streaming.stream_trade_bars, {"trades": initial_trades}, {"trades": late_trades}
    )
    assert_same_rows(bars_df.toArrow(), stated("stream_trade_bars"))


def test_price_bars_use_event_time_not_arrival_order(deliver):
    batches = {"orderbook": [book(5, 900, bid=99.0)]}, {
        "orderbook": [book(4, 900), book(9, 100), book(7, 950, ask=0.0)]
    }
    [bar] = collect_dicts(deliver(streaming.stream_price_bars, *batches))
    assert (bar["bar_end"], bar["last_mid"], bar["quote_count"]) == (1_000, 100.0, 3)


def test_late_row_merges_two_uptime_sessions(deliver, stated):
    first_batch = {
        "orderbook": [book(1, 0), book(2, 240_000)],
        "trades": [trade(1, 360_001), trade(2, 240_001, mkt_type="spot")],
    }
    sessions_df = deliver(
        streaming.stream_collector_health, first_batch, {"trades": [trade(3, 120_000)]}
    )
    assert_same_rows(sessions_df.toArrow(), stated("stream_collector_health"))
    assert sorted(
        (row["message_count"], row["went_silent"]) for row in collect_dicts(sessions_df)
    ) == [(1, False), (1, False), (3, True)]


def test_late_snapshots_can_raise_or_lower_equity_floor(deliver, stated):
    rng = random.Random(3)

    def make_random_snapshot(snapshot_id: int) -> dict:
        equity = rng.choice([None, 0.0, *range(96_500, 104_000, 250)])
        return {
            "snapshot_id": snapshot_id,
            "account_id": rng.randrange(40),
            "updated_at": MIDNIGHT_MS + rng.randrange(-6, 9) * HOUR_MS // 4,
            "balance": rng.choice(
                [
                    None,
                    *(
                        {"wallet_balance": w, "margin_balance": equity}
                        for w in range(96_000, 104_000, 1_000)
                    ),
                ]
            ),
        }

    batches = [
        {
            "account_snapshots": [
                make_random_snapshot(batch_id * 100 + n) for n in range(100)
            ]
        }
        for batch_id in range(3)
    ]
    accounts_df = deliver(
        streaming.stream_equity_floor, *batches, stop_at="account_days"
    )
    assert_same_rows(accounts_df.toArrow(), stated("stream_equity_floor"))
    assert {row["status"] for row in collect_dicts(accounts_df)} >= {
        "ok",
        "invalid",
        "breached",
    }


def test_trade_dedup_keeps_lowest_message_id_regardless_of_arrival_order(
    deliver, stated
):
    first, second, third = in_three_deliveries(random_messages(1, 600))
    trades_df = deliver(streaming.stream_dedup_trades, second, third, first)
    assert_same_rows(trades_df.toArrow(), stated("stream_dedup_trades"))


def test_interrupted_flush_stores_or_quarantines_each_message_exactly_once(
    spark, tmp_path, deliver, stated
):
    messages = random_messages(2, 300)
    stored_df = deliver(
        streaming.stream_ingest, *in_three_deliveries(messages), stop_at="trades_spot"
    )
    assert_same_rows(stored_df.toArrow(), stated("stream_ingest"))
    store = IngestedStore(spark, str(tmp_path / "out"))
    processed_ids = [
        row["msg_id"]
        for row in collect_dicts(stored_df) + collect_dicts(store.quarantine.read())
    ]
    assert sorted(processed_ids) == [row["msg_id"] for row in messages]
    assert (
        sum(
            row["row_count"]
            for row in collect_dicts(build_load_report(store))
            if row["status"] == "ok"
        )
        == stored_df.count()
    )


@pytest.mark.parametrize("cut", [in_three_deliveries, in_disorder, in_reverse])
def test_live_features_continue_across_batches(deliver, stated, cut):
    features_df = deliver(
        streaming.stream_live_features,
        *cut(random_messages(3, 1_500)),
        stop_at="windows",
    )
    expected = without_publication_time(
        expected_features(stated("valid_messages").to_pylist())
    )
    assert len(expected) > 300
    assert collect_dicts(features_df, "msg_id") == expected


def test_signals_handle_alternating_backlog_and_steady_state_batches(
    deliver, stated, monkeypatch
):
    monkeypatch.setattr("tickloom.streaming.windows.PART_ROWS", 400)
    messages = random_messages(6, 2_400)
    batches = [
        messages[:900],
        messages[900:1_000:2],
        messages[1_000:1_200],
        messages[900:],
    ]
    signals_df = deliver(
        streaming.stream_signals,
        *({"stream_messages": batch} for batch in batches),
        stop_at="windows",
    )
    expected = expected_signal_ids(
        expected_features(stated("valid_messages").to_pylist())
    )
    assert [row["msg_id"] for row in collect_dicts(signals_df, "msg_id")] == expected


def test_live_features_do_not_depend_on_chunk_sizes_or_other_symbols(
    spark, source, stated
):
    add_parquet_file(source, "stream_messages", random_messages(4, 1_500))
    events_df = live.live_events(
        valid_records(Store(spark, str(source)).table("stream_messages")), ["BTC/USDT"]
    )
    features_df = live.live_features(
        live.measure_lists(events_df, chunk_rows=16, part_rows=20), chunk_rows=16
    )
    expected = expected_features(stated("valid_messages").to_pylist())
    assert collect_dicts(features_df, "msg_id") == [
        row for row in expected if row["symbol"] == "BTC/USDT"
    ]


def test_sample_message_replay_matches_reference_model(full_spark, data_dir):
    expected = expected_features(
        run_sql(sql.build_query("valid_messages"), data_dir).to_pylist()
    )
    assert collect_dicts(
        features.replay_live_features(full_spark, data_dir), "msg_id"
    ) == without_publication_time(expected)


@pytest.mark.parametrize("cut", [in_three_deliveries, in_disorder])
def test_latest_state_retains_inactive_instruments_and_marks_them_stale(
    deliver, stated, cut
):
    messages = [
        row
        for n, row in enumerate(random_messages(5, 1_200))
        if n < 400 or "ETH" not in row["data"]
    ]
    funding = feed_row(
        0,
        MIDNIGHT_MS,
        symbol="SOL/USDT",
        funding_rate=0.01,
        next_funding_rate_timestamp=0,
    )
    state_df = deliver(
        streaming.stream_latest_state,
        *cut([make_message(-1, "funding_rate", funding), *messages]),
    )
    latest_by_symbol = {
        row["symbol"]: row
        for row in without_publication_time(
            expected_features(stated("valid_messages").to_pylist())
        )
    }
    btc, eth, sol = collect_dicts(state_df, "symbol")
    assert (btc, eth) == (
        {**latest_by_symbol["BTC/USDT"], "is_fresh": True},
        {**latest_by_symbol["ETH/USDT"], "is_fresh": False},
    )
    assert (sol["msg_id"], sol["best_bid"], sol["is_fresh"]) == (None, None, False)


def test_late_message_can_retract_latest_state(deliver, stated):
    messages = random_messages(7, 400)
    outlier = make_message(
        messages[200]["msg_id"] + 1, "trades", trade(0, MIDNIGHT_MS + 400 * DAY_MS)
    )
    state_df = deliver(
        streaming.stream_latest_state,
        {"stream_messages": messages},
        {"stream_messages": [outlier]},
    )
    latest_id_by_symbol = {
        row["symbol"]: row["msg_id"]
        for row in expected_features(stated("valid_messages").to_pylist())
    }
    assert {row["symbol"]: row["msg_id"] for row in collect_dicts(state_df)} == {
        "ETH/USDT": None
    } | latest_id_by_symbol
    assert latest_id_by_symbol["BTC/USDT"] < outlier["msg_id"]


def test_features_pause_after_future_timestamp_until_event_time_catches_up(
    deliver, stated
):
    messages = random_messages(8, 900)
    messages.insert(
        201,
        make_message(
            messages[200]["msg_id"] + 1, "orderbook", book(0, MIDNIGHT_MS + 4_000)
        ),
    )
    features_df = deliver(
        streaming.stream_live_features, *in_three_deliveries(messages)
    )
    expected = without_publication_time(
        expected_features(stated("valid_messages").to_pylist())
    )
    id_buckets = [
        row["msg_id"] // (250 * 10**9)
        for row in expected
        if row["symbol"] == "BTC/USDT"
    ]
    assert collect_dicts(features_df, "msg_id") == expected and set(id_buckets) == {
        0,
        2,
        3,
    }


def test_far_future_timestamp_does_not_skew_partitions_or_grow_state(spark):
    null_cols = (
        f"double(NULL) AS {name}"
        for name in ("best_bid", "best_ask", "bid_volume", "ask_volume")
    )
    series_cols = (
        "'basalt' AS exchange_id",
        "'BTC/USDT' AS symbol",
        "'trades_swap' AS feed",
    )
    time_cols = (
        f"IF(id = 0, {2 * MIDNIGHT_MS}, id) AS timestamp",
        "id AS published_ms",
    )
    events_df = spark.range(1_000_000).selectExpr(
        "id AS msg_id", *series_cols, *time_cols, *null_cols, "1D AS value"
    )
    metrics_df = live.measure_lists(events_df)
    assert (
        max(
            row["count"]
            for row in metrics_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 600_000
    )
    assert sorted(
        row["msg_id"] for row in collect_dicts(live.retained_events(metrics_df))
    ) == [0, 999_999]


def test_feed_with_stalled_event_time_is_spread_across_partitions(spark):
    null_cols = (
        f"double(NULL) AS {name}"
        for name in ("best_bid", "best_ask", "bid_volume", "ask_volume")
    )
    series_cols = (
        "'basalt' AS exchange_id",
        "'BTC/USDT' AS symbol",
        "'trades_swap' AS feed",
    )
    # After the first two messages, even IDs are late: inside the 2-second window but outside the 1-second window.
    time_cols = (
        "CASE WHEN id = 0 THEN 0 WHEN id % 2 = 0 THEN 1000L ELSE 2500L END AS timestamp",
        "id AS published_ms",
    )
    events_df = spark.range(1_000_000).selectExpr(
        "id AS msg_id", *series_cols, *time_cols, *null_cols, "1D AS value"
    )
    warmed_up_df = live.measure_lists(events_df).filter("span_ms = 2500")
    assert (
        warmed_up_df.filter("flow_1s = (msg_id + 1) / 2 AND flow_2s = msg_id").count()
        == 500_000
    )
    assert (
        max(
            row["count"]
            for row in warmed_up_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 350_000
    )


@pytest.mark.parametrize("cut", [in_three_deliveries, in_disorder, in_reverse])
def test_signal_cooldown_persists_across_restarts(deliver, stated, cut):
    signals_df = deliver(
        streaming.stream_signals,
        *cut(random_messages(6, 2_400)),
        stop_at="last_signals",
    )
    expected = expected_signal_ids(
        expected_features(stated("valid_messages").to_pylist())
    )
    assert len(expected) > 10
    assert [row["msg_id"] for row in collect_dicts(signals_df, "msg_id")] == expected
    assert {
        (row["expected_edge_bps"], row["confidence"], row["notional_usd"])
        for row in collect_dicts(signals_df)
    } == {(23, 0.35, 2_500)}


def test_records_are_preserved_from_collector_to_store(
    spark, tmp_path, data_dir, deliver, stated
):
    payloads = run_sql("FROM venue_payloads", data_dir).to_pylist()
    batches = {"venue_payloads": payloads[::2]}, {"venue_payloads": payloads[1::2]}
    messages = collect_dicts(
        deliver(streaming.collect_market_feeds, *batches, stop_at="stream_messages")
    )
    messages_by_key = {
        itemgetter("payload_id", "item_no", "stream_key")(row): row for row in messages
    }

    feeds = {
        "books": "orderbook",
        "trades": "trades",
        "derivatives": None,
        "liquidations": "liquidations",
    }
    records = [
        {"feed": feed, **row}
        for kind, feed in feeds.items()
        for row in stated(f"normalize_{kind}").to_pylist()
    ]
    assert len(messages) == len(records)
    for record in records:
        stream_key_parts = [
            "md",
            record["exchange_id"],
            record.get("mkt_type", "swap"),
            record["symbol"].replace("/", "-"),
            record["feed"],
        ]
        row = messages_by_key[
            record["payload_id"], record.get("item_no", 0), ":".join(stream_key_parts)
        ]
        assert row["timestamp"] == record["timestamp"]
        if record["feed"] == "trades" and record["mkt_type"] == "spot":
            record["trade_id"] = int(record["trade_id"])
        assert json.loads(row["data"]).items() <= record.items()

    quarantined_ids = {
        row["payload_id"]
        for row in collect_dicts(
            Collector(spark, str(tmp_path / "out")).quarantine.read()
        )
    }
    assert quarantined_ids and quarantined_ids.isdisjoint(
        row["payload_id"] for row in messages
    )
    assert streaming.stream_ingest(
        spark, str(tmp_path / "out"), str(tmp_path / "store")
    ).count() == len(records)
    book_metrics_df = features.book_metrics(spark, str(tmp_path / "store"))
    assert book_metrics_df.count() == sum(
        record["feed"] == "orderbook" for record in records
    )


def test_collector_assigns_sequential_message_ids_for_live_jobs(
    spark, tmp_path, data_dir, deliver
):
    payloads = run_sql(
        f"SELECT * REPLACE ({2**62} - payload_id AS payload_id) FROM venue_payloads",
        data_dir,
    )
    payloads = sorted(payloads.to_pylist(), key=itemgetter("local_timestamp"))
    midpoint = len(payloads) // 2
    deliver(
        streaming.collect_market_feeds,
        {"venue_payloads": payloads[:midpoint]},
        {"venue_payloads": payloads[midpoint:]},
    )
    bus_dir = str(tmp_path / "out")
    messages = collect_dicts(
        Collector(spark, bus_dir).messages.read(), "published_at", "msg_id"
    )
    assert [row["msg_id"] for row in messages] == list(range(len(messages)))

    features_df = streaming.stream_live_features(
        spark, bus_dir, str(tmp_path / "features"), batch_files=2
    )
    expected = without_publication_time(
        expected_features(
            run_sql(sql.build_query("valid_messages"), bus_dir).to_pylist()
        )
    )
    assert len(expected) > 100 and collect_dicts(features_df, "msg_id") == expected


def test_skewed_account_snapshots_are_pruned_before_shuffle(spark):
    balance_expr = "named_struct('wallet_balance', 1E5, 'margin_balance', 1E5 + hash(id) % 5000) AS balance"
    snapshots_df = spark.range(90_000).selectExpr(
        "id AS snapshot_id", "1L AS account_id", "id AS updated_at", balance_expr
    )
    assert extract_pruned_readings(snapshots_df).count() < 300


def test_live_stream_processes_newly_arrived_files(spark, tmp_path, source):
    add_parquet_file(source, "trades", [trade(1, 1)])
    output = str(tmp_path / "out")
    run_config = StreamRunConfig(str(tmp_path / "progress"), live=True)
    query = maintain_trade_bars(
        Store(spark, str(source)).stream("trades"), output, run_config
    )
    try:
        query.processAllAvailable()
        add_parquet_file(source, "trades", [trade(2, 2)])
        deadline = time.monotonic() + 120
        while (query.lastProgress or {}).get(
            "batchId", 0
        ) < 1 and time.monotonic() < deadline:
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert [
        row["trade_count"]
        for row in collect_dicts(trade_bar_table(spark, output).read())
    ] == [2]


def test_missing_state_raises_instead_of_resetting(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "value INT")
    assert table.before(0).count() == table.read().count() == 0
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        table.before(1)


def test_backlog_can_be_processed_one_file_per_batch(spark, tmp_path, source):
    for seq in range(3):
        add_parquet_file(source, "trades", [trade(seq, 1)])
    trades_df = Store(spark, str(source)).stream("trades", max_files_per_batch=1)
    output = str(tmp_path / "out")
    query = maintain_trade_bars(
        trades_df, output, StreamRunConfig(str(tmp_path / "progress"))
    )
    query.awaitTermination()
    assert [progress["numInputRows"] for progress in query.recentProgress] == [1, 1, 1]
    assert [
        row["trade_count"]
        for row in collect_dicts(trade_bar_table(spark, output).read())
    ] == [3]
