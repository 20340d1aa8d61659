"""Streaming state must stay bounded as history grows, without dropping late-arriving rows."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    MIDNIGHT_MS,
    add_parquet_file,
    collect_dicts,
    make_df,
    make_message,
    make_snapshot,
    trade,
)
from tests.compare import assert_same_rows, run_sql
from tests.live_model import expected_entries, expected_features, random_messages
from tickloom.functions.time import DAY_MS, HOUR_MS
from tickloom.operators import relational
from tickloom.plans import sql, streaming
from tickloom.sources import batch_tables, files
from tickloom.sources.batch_tables import MergedTable, get_tier_ranges
from tickloom.sources.bus import MessageBus
from tickloom.sources.ingested import IngestedStore
from tickloom.sources.store import Store
from tickloom.streaming import bars, dedup, equity_floor, live, loader
from tickloom.streaming.runner import StreamRunConfig
from tickloom.streaming.saved_lists import EventListStore
from tickloom.streaming.seen_ids import SeenIds
from tickloom.streaming.windows import LateMessageTracker, get_resume_points


@pytest.fixture
def merging_often(monkeypatch):
    monkeypatch.setattr(batch_tables, "MERGE_EVERY", 2)


@pytest.fixture
def run(tmp_path) -> StreamRunConfig:
    return StreamRunConfig(str(tmp_path / "progress"))


def await_stateless_query(query) -> int:
    """Wait for the query to terminate, assert it used no stateful operators, and return its batch count."""
    query.awaitTermination()
    assert not any(progress["stateOperators"] for progress in query.recentProgress)
    return len(query.recentProgress)


def rows_per_batch(table_dir) -> dict[str, int]:
    return {
        batch_dir.name: sum(
            pq.read_metadata(path).num_rows for path in batch_dir.glob("*.parquet")
        )
        for batch_dir in table_dir.glob("batch=*")
    }


def features_after(source_dir, msg_id: int = -1) -> list[dict]:
    rows = expected_features(
        run_sql(sql.build_query("valid_messages"), source_dir).to_pylist()
    )
    return [
        {name: row[name] for name in row if name != "published_ms"}
        for row in rows
        if row["msg_id"] > msg_id
    ]


def test_directory_and_resume_point_counts_stay_small_over_a_year_of_batches():
    for batch_count in (0, 1, 16, 4_095, 65_535, 10_512_000):
        tiers = get_tier_ranges(batch_count)
        assert (
            sum(len(tier_range) * 16**tier for tier, tier_range in enumerate(tiers))
            == batch_count
            and sum(map(len, tiers)) < 200
        )
    assert len(get_resume_points(10_512_000)) < 40
    assert all(
        {0, n + 1} <= set(get_resume_points(n + 1)) <= {n + 1, *get_resume_points(n)}
        for n in range(3_000)
    )


def test_compaction_preserves_data_and_deletes_only_its_own_directories(
    spark, tmp_path, merging_often
):
    def open_table() -> MergedTable:
        def sum_by_key(df):
            return df.groupBy("key").sum("value").toDF("key", "value")

        return MergedTable(
            spark, str(tmp_path), "key INT, value BIGINT", "key", sum_by_key
        )

    table, expected = open_table(), {}
    assert table.read().count() == 0
    for batch_id, keys in enumerate([[1, 2], [2], [3], [], [3], [1], [], [2, 2]]):
        batch_df = make_df(
            spark, table.schema, ({"key": key, "value": batch_id} for key in keys)
        )
        (table if batch_id else open_table()).write(batch_df, batch_id)
        table.write(batch_df, batch_id)
        expected |= {
            key: expected.get(key, 0) + batch_id * keys.count(key) for key in keys
        }
        assert dict(table.read().collect()) == expected
    assert sorted(rows_per_batch(tmp_path / "tier=0")) == [
        f"batch={n}" for n in (0, 4, 5, 6, 7)
    ]
    assert table.before(8).count() == 3 and all(
        "tier=3" in path for path in table.before(8).inputFiles()
    )


@pytest.mark.parametrize("max_literals", [0, 10])
def test_search_pushes_filter_down_to_scan(
    spark, tmp_path, monkeypatch, capsys, max_literals
):
    monkeypatch.setattr(relational, "MAX_LITERALS", max_literals)
    table = MergedTable(spark, str(tmp_path), "id BIGINT", "id", lambda df: df)
    table.write(spark.range(100), 0)
    matched_df = table.search(spark.range(20, 200, 50), 1)
    matched_df.explain("formatted")
    assert sorted(matched_df.collect()) == [(20,), (70,)]
    assert (
        "In(id, [" if max_literals else "GreaterThanOrEqual(id,20)"
    ) in capsys.readouterr().out


def test_seen_ids_are_exact_and_stored_as_contiguous_ranges(
    spark, tmp_path, merging_often
):
    rng = random.Random(1)
    seen_ids = SeenIds(spark, str(tmp_path))
    expected_ids = set()
    candidate_ids = [
        -(2**63),
        2**63 - 1,
        *range(-40, 40),
        *range(2**20 - 20, 2**20 + 20),
    ]
    for batch_id in range(3):
        ids = rng.choices(candidate_ids, k=70)
        batch_df = make_df(
            spark, "msg_id BIGINT", ({"msg_id": msg_id} for msg_id in ids)
        )
        unseen_ids = sorted(
            row["msg_id"] for row in collect_dicts(seen_ids.unseen(batch_df, batch_id))
        )
        assert unseen_ids == sorted(
            msg_id for msg_id in ids if msg_id not in expected_ids
        )
        seen_ids.write(batch_df, batch_id)
        expected_ids.update(ids)
    assert seen_ids.count(range(-5, 2**20), 3) == sum(
        -5 <= msg_id < 2**20 for msg_id in expected_ids
    )
    seen_ids.write(spark.range(300_000).filter("id <> 5000").toDF("msg_id"), 3)
    assert sorted(
        seen_ids.ranges.before(4).filter("first_id BETWEEN 0 AND 1E6").collect()
    ) == [
        (0, 0, 4_999),
        (0, 5_001, 299_999),
    ]


def test_loader_stores_contiguous_ids_as_one_range_and_deduplicates_redeliveries(
    spark, tmp_path, run, merging_often
):
    messages = [make_message(n, "trades", trade(n, MIDNIGHT_MS)) for n in range(400)]
    for batch_id in range(4):
        add_parquet_file(
            tmp_path,
            "stream_messages",
            messages[100 * batch_id : 100 * batch_id + 100] + messages[:1] * 5_000,
        )
    store = IngestedStore(spark, str(tmp_path / "store"))
    assert (
        await_stateless_query(
            loader.load_store(
                Store(spark, str(tmp_path)).stream("stream_messages", 1), store, run
            )
        )
        == 4
    )
    assert SeenIds(spark, f"{run.progress}/seen_ids").ranges.before(4).collect() == [
        (0, 0, 399)
    ]
    assert sorted(
        row["msg_id"] for row in collect_dicts(loader.stored_records(store))
    ) == list(range(400))


def test_trade_dedup_detects_late_duplicates_with_one_state_row_per_series(
    spark, tmp_path, run, merging_often
):
    def make_trade_message(msg_id: int, trade_id: str, day: int) -> dict:
        symbol = "BTC/USDT" if trade_id.isdigit() else "ETH/USDT"
        return make_message(
            msg_id,
            "trades",
            trade(0, MIDNIGHT_MS + day * DAY_MS, trade_id=trade_id, symbol=symbol),
        )

    for day in range(4):
        ids = range(100 * day + 10, 100 * day + 60)
        add_parquet_file(
            tmp_path,
            "stream_messages",
            [make_trade_message(n, f"{'id-' * (n % 2)}{n}", day) for n in ids],
        )
    bus = MessageBus(spark, str(tmp_path), 1)
    output = str(tmp_path / "out")
    assert (
        await_stateless_query(dedup.dedup_trades(bus.stream(live=True), output, run))
        == 4
    )
    assert rows_per_batch(tmp_path / "progress/frontier") == {
        "batch=2": 2,
        "batch=3": 2,
    }

    late_id_pairs = [
        (900, "10"),
        (901, "id-11"),
        (1, "12"),
        (2, "id-13"),
        (902, "010"),
        (903, "77"),
    ]
    add_parquet_file(
        tmp_path,
        "stream_messages",
        [make_trade_message(*id_pair, day=9) for id_pair in late_id_pairs],
    )
    await_stateless_query(dedup.dedup_trades(bus.stream(live=True), output, run))
    assert rows_per_batch(tmp_path / "out/first_copies")["batch=4"] == 2
    expected = run_sql(sql.build_query("stream_dedup_trades"), tmp_path)
    assert_same_rows(dedup.DeduplicatedTrades(spark, output).read().toArrow(), expected)


def test_trade_dedup_state_stays_bounded_over_100_batches(spark, tmp_path, run):
    def make_trade_message(msg_id: int, trade_id: int, hour: int) -> dict:
        return make_message(
            msg_id,
            "trades",
            trade(0, MIDNIGHT_MS + hour * HOUR_MS, trade_id=str(trade_id)),
        )

    for hour in range(99):
        add_parquet_file(
            tmp_path,
            "stream_messages",
            [
                make_trade_message(n, n, hour)
                for n in range(10 * hour + 10, 10 * hour + 20)
            ],
            hour,
        )
    add_parquet_file(
        tmp_path,
        "stream_messages",
        [make_trade_message(5_000, 10, 99), make_trade_message(1, 11, 99)],
        99,
    )
    output = tmp_path / "out"
    assert (
        await_stateless_query(
            dedup.dedup_trades(
                MessageBus(spark, str(tmp_path), 1).stream(live=True), str(output), run
            )
        )
        >= 99
    )
    assert rows_per_batch(tmp_path / "progress/frontier") == {
        "batch=98": 1,
        "batch=99": 1,
    }
    assert (
        len(list(output.glob("trade_ids/tier=*/batch=*")))
        < 2 * batch_tables.MERGE_EVERY
    )
    expected = run_sql(sql.build_query("stream_dedup_trades"), tmp_path)
    assert_same_rows(
        dedup.DeduplicatedTrades(spark, str(output)).read().toArrow(), expected
    )


def test_trade_bars_are_stateless_and_older_batches_are_compacted(
    spark, tmp_path, run, merging_often
):
    for day in range(4):
        add_parquet_file(
            tmp_path,
            "trades",
            [trade(day, MIDNIGHT_MS + day * DAY_MS), trade(10 + day, MIDNIGHT_MS)],
        )
    output = str(tmp_path / "out")
    assert (
        await_stateless_query(
            bars.maintain_trade_bars(
                Store(spark, str(tmp_path)).stream("trades", 1), output, run
            )
        )
        == 4
    )
    merged_df = bars.trade_bar_table(spark, output).before(4)
    assert_same_rows(
        merged_df.toArrow(), run_sql(sql.build_query("stream_trade_bars"), tmp_path)
    )


def test_late_snapshot_clears_earlier_breach_and_reads_only_affected_day(
    spark, tmp_path, run, monkeypatch
):
    def run_floor_monitor() -> list[tuple]:
        snapshots_df = Store(spark, str(tmp_path)).stream("account_snapshots")
        await_stateless_query(
            equity_floor.watch_equity_floors(snapshots_df, str(tmp_path / "out"), run)
        )
        accounts = collect_dicts(
            equity_floor.account_table(spark, str(tmp_path / "out")).read(),
            "account_id",
        )
        return [(row["status"], row["breached_at"]) for row in accounts]

    noon = MIDNIGHT_MS + 12 * HOUR_MS
    healthy_snapshots = [
        make_snapshot(10 + n, noon + n // 2 * DAY_MS, 100_000.0, account_id=1 + n % 2)
        for n in range(60)
    ]
    add_parquet_file(
        tmp_path,
        "account_snapshots",
        [make_snapshot(1, noon + 1, 96_500.0), *healthy_snapshots],
    )
    assert run_floor_monitor() == [("breached", noon + 1), ("ok", None)]

    search_results = []
    original_search = MergedTable.search
    monkeypatch.setattr(
        MergedTable,
        "search",
        lambda *args: search_results.append(matched_df := original_search(*args))
        or matched_df,
    )
    add_parquet_file(
        tmp_path,
        "account_snapshots",
        [make_snapshot(2, noon - HOUR_MS, 99_000.0, wallet=98_000.0)],
    )
    assert run_floor_monitor() == [("ok", None), ("ok", None)]
    assert sorted(df.count() for df in search_results) == [1, 2]


def test_live_window_state_stays_bounded_and_redelivery_triggers_no_replay(
    spark, tmp_path, run, monkeypatch
):
    monkeypatch.delattr(MessageBus, "replay")
    monkeypatch.delattr("tickloom.features.live.measure_lists")
    messages = random_messages(3, 900)
    output = str(tmp_path / "out")
    for start in range(0, 900, 100):
        add_parquet_file(
            tmp_path,
            "stream_messages",
            messages[start : start + 100] + messages[: 5 * (start == 800)],
            modified=start,
        )
    assert (
        await_stateless_query(
            live.journal_features(MessageBus(spark, str(tmp_path), 1), output, run)
        )
        == 9
    )
    assert collect_dicts(
        live.feature_table(spark, output).read(), "msg_id"
    ) == features_after(tmp_path)
    state_row_counts = rows_per_batch(tmp_path / "progress/windows")
    assert (
        sorted(state_row_counts) == [f"batch={n}" for n in range(3, 9)]
        and max(state_row_counts.values()) < 80
    )


def test_late_message_tracker_covers_all_resume_points_with_two_snapshots(
    spark, tmp_path
):
    tracker = LateMessageTracker(spark, str(tmp_path))
    late_ids = {1: 50, 2: 10, 3: 60, 17: 30, 18: 70, 20: 80, 65: 90}
    for batch_id, msg_id in late_ids.items():
        late_df = spark.range(msg_id, msg_id + 3).selectExpr(
            "'opal' AS exchange_id", "'A/B' AS symbol", "id AS msg_id"
        )
        tracker.write(late_df, batch_id)
        tracker.write(late_df, batch_id)
    assert rows_per_batch(tmp_path) == {"batch=20": 4, "batch=65": 3}
    for resume_point in get_resume_points(65):
        expected = min(
            msg_id for batch_id, msg_id in late_ids.items() if batch_id >= resume_point
        )
        assert (
            min(row["msg_id"] for row in collect_dicts(tracker.since(resume_point)))
            == expected
        )


def test_replay_fails_when_bus_no_longer_retains_messages(spark, tmp_path, monkeypatch):
    original_replay = MessageBus.replay
    messages = random_messages(3, 100)
    monkeypatch.setattr(
        MessageBus, "replay", lambda *args: original_replay(*args).filter("msg_id > 0")
    )
    for mtime, batch in enumerate([messages[::2], messages[1::2]]):
        add_parquet_file(tmp_path, "stream_messages", batch, modified=mtime)
    with pytest.raises(StreamingQueryException, match="no longer has"):
        streaming.stream_live_features(
            spark, str(tmp_path), str(tmp_path / "out"), batch_files=1
        )


def test_event_lists_are_independent_of_delivery_order_and_recover_from_interruption(
    spark, tmp_path, monkeypatch
):
    def run_compaction() -> dict[int, int]:
        entries = collect_dicts(
            streaming.compact_live_state(
                spark, str(tmp_path), str(tmp_path / "state"), batch_files=1
            )
        )
        return {row["msg_id"]: row["entry_no"] for row in entries}

    def compute_expected() -> dict[int, int]:
        return expected_entries(
            run_sql(sql.build_query("valid_messages"), tmp_path).to_pylist()
        )

    def interrupt(*_):
        raise InterruptedError("stopped on purpose")

    timestamps_by_id = {1: 7_000, 2: 0, 3: 10_000}
    late_message, *on_time_messages = (
        make_message(n, "trades", trade(n, timestamp, symbol="SOL/USDT"))
        for n, timestamp in timestamps_by_id.items()
    )
    messages = random_messages(5, 300)
    event_store = EventListStore(spark, str(tmp_path / "state"))
    for mtime, batch in enumerate(
        [messages[::2] + on_time_messages, messages[1::2], messages[:40]]
    ):
        add_parquet_file(tmp_path, "stream_messages", batch, modified=mtime)
    entries_before = run_compaction()
    assert entries_before == compute_expected() and 2 not in entries_before
    assert rows_per_batch(tmp_path / "state/entries") == {
        "batch=1": len(entries_before),
        "batch=2": len(entries_before),
    }

    add_parquet_file(tmp_path, "stream_messages", [late_message], modified=3)
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patched.setattr(files, "_move", interrupt)
        run_compaction()
    assert {
        row["msg_id"] for row in collect_dicts(event_store.entries.read())
    } == entries_before.keys()
    monkeypatch.setattr("tickloom.streaming.windows.PART_ROWS", 0)
    assert run_compaction() == compute_expected() == entries_before | {1: 0, 2: 1, 3: 2}
    last_report = collect_dicts(event_store.report.read(), "batch_id")[-1]
    assert (
        last_report["batch_id"],
        last_report["events"],
        last_report["entries_held"],
    ) == (3, 1, len(entries_before) + 2)
    assert last_report["within_limit"] == (last_report["elapsed_ms"] <= 3_000)


def test_live_features_resume_from_saved_event_lists_alone(spark, tmp_path):
    messages = random_messages(3, 900)
    state_dir = str(tmp_path / "state")
    add_parquet_file(tmp_path / "old", "stream_messages", messages[:400])
    streaming.compact_live_state(spark, str(tmp_path / "old"), state_dir)
    for batch in (messages[390:600:2], messages[400:]):
        add_parquet_file(tmp_path / "new", "stream_messages", batch)
        features_df = streaming.stream_live_features(
            spark, str(tmp_path / "new"), str(tmp_path / "out"), state=state_dir
        )
    add_parquet_file(tmp_path / "whole", "stream_messages", messages)
    assert (
        collect_dicts(features_df, "msg_id")
        == features_after(tmp_path / "whole", messages[399]["msg_id"])
        != []
    )
