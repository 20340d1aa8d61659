"""End-to-end tests for the recording pipeline, store compaction, and date partition pruning in repairs and slices."""

import datetime as dt
import zipfile

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    DAY,
    MIDNIGHT_MS,
    add_parquet_file,
    collect_dicts,
    feed_row,
    make_message,
    trade,
)
from tests.compare import assert_same_rows, run_sql
from tickloom.functions.time import DAY_MS
from tickloom.plans import ingest, recording, sql, streaming
from tickloom.schemas import FEEDS
from tickloom.sources.day_store import DailyFeedStore
from tickloom.sources.ingested import IngestedStore
from tickloom.sources.lake import Lake
from tickloom.sources.scope import SeriesSlice

SERIES_FOLDER = "exchange_id=basalt/mkt_type=swap/symbol=BTC%2FUSDT"


def stop(*_, **__):
    raise InterruptedError("stopped on purpose")


def days_written(store_dir, version: int) -> list[int]:
    partition_dirs = store_dir.glob(f"raw=trades/version={version}/*/*/*/*")
    return sorted(
        (dt.date.fromisoformat(partition_dir.name.split("=")[1]) - DAY).days
        for partition_dir in partition_dirs
    )


def corrupt_files(paths) -> None:
    """Overwrite the files with invalid content so that any job reading them fails."""
    paths = list(paths)
    assert paths
    for path in paths:
        path.write_bytes(b"deliberately unreadable")


def stored_files(store_dir, *day_offsets: int) -> list:
    return [
        path
        for day_offset in day_offsets
        for path in store_dir.rglob(
            f"*_date={DAY + dt.timedelta(day_offset)}/*.parquet"
        )
    ]


def add_zip(root, kind: str, day_offset: int, lines: list[str]):
    partition_dir = (
        root
        / f"archives/{SERIES_FOLDER}/kind={kind}/archive_date={DAY + dt.timedelta(day_offset)}"
    )
    partition_dir.mkdir(parents=True)
    with zipfile.ZipFile(
        partition_dir / "day.zip", "w", zipfile.ZIP_DEFLATED
    ) as zip_file:
        zip_file.writestr("day.csv", "\n".join(lines))
    return partition_dir / "day.zip"


def test_capture_resumed_after_interruption_between_stages_produces_the_same_lake(
    spark, tmp_path, data_dir, monkeypatch
):
    def run_capture():
        return recording.capture_to_lake(spark, str(tmp_path), str(tmp_path / "out"))

    payloads = run_sql(
        "FROM venue_payloads WHERE channel IN ('trades', 'liquidations')", data_dir
    ).to_pylist()
    add_parquet_file(tmp_path, "venue_payloads", payloads[::2])
    run_capture()
    add_parquet_file(tmp_path, "venue_payloads", payloads[1::2])
    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(Lake, "write", stop)
        run_capture()
    daily_summary = run_capture().toArrow()
    assert_same_rows(
        daily_summary, run_sql(sql.build_query("capture_to_lake"), tmp_path)
    )

    stages = pq.read_table(tmp_path / "out/report/batch=1").to_pylist()
    report = {row.pop("stage"): tuple(row.values()) for row in stages}
    stored_count, exported_count = (
        sum(daily_summary[name].to_pylist()) for name in ("stored_rows", "row_count")
    )
    rejected_count = ingest.rejected_payloads(spark, str(tmp_path)).count()
    assert report == {
        "collector": (len(payloads), stored_count, rejected_count),
        "loader": (stored_count, stored_count, 0),
        "lake": (stored_count, exported_count, stored_count - exported_count),
    }


def test_compaction_rewrites_only_partitions_with_new_rows_and_deletes_compacted_batches(
    spark, tmp_path, monkeypatch
):
    def run_compaction():
        return recording.compact_store(
            spark, str(tmp_path), str(store_dir), batch_files=1
        )

    store_dir = tmp_path / "store"
    seed_trades = [trade(n, MIDNIGHT_MS + n * DAY_MS, price=None) for n in range(3)]
    for feed in FEEDS:
        add_parquet_file(tmp_path, feed, seed_trades if feed == "trades" else [])
    for msg_id in range(2):
        add_parquet_file(
            tmp_path,
            "stream_messages",
            [make_message(msg_id, "trades", trade(7, MIDNIGHT_MS, amount=0.0))],
        )
    run_compaction()
    assert (
        days_written(store_dir, 0) == [0, 1, 2] and len(stored_files(store_dir, 0)) == 1
    )
    assert not list(store_dir.glob("loaded/trades_swap/batch=*"))

    late_trades = [
        trade(8, MIDNIGHT_MS + DAY_MS, trade_id="x"),
        trade(9, MIDNIGHT_MS + 5 * DAY_MS, mkt_type="spot", trade_id=9),
    ]
    add_parquet_file(
        tmp_path,
        "stream_messages",
        [make_message(2 + n, "trades", row) for n, row in enumerate(late_trades)],
    )
    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(DailyFeedStore, "_commit", stop)
        run_compaction()
    expected = run_sql(sql.build_query("compact_store"), tmp_path)
    for _ in range(2):
        assert_same_rows(run_compaction().toArrow(), expected)
    assert (days_written(store_dir, 1), days_written(store_dir, 2)) == ([1, 5], [])

    rows = collect_dicts(DailyFeedStore(spark, str(store_dir)).table("trades"), "seq")
    assert rows[:3] == [{**row, "trade_sequence": None} for row in seed_trades]
    assert [(row["seq"], row["trade_id"]) for row in rows[3:]] == [
        (3, "7"),
        (4, "7"),
        (5, "x"),
        (6, "9"),
    ]


def test_external_loader_batches_are_listed_instead_of_deleted(spark, tmp_path):
    out_of_range_trade = trade(1, 2**62)
    add_parquet_file(
        tmp_path, "stream_messages", [make_message(1, "trades", out_of_range_trade)]
    )
    loaded_dir = str(tmp_path / "loaded")
    store = DailyFeedStore(spark, str(tmp_path / "store"))
    streaming.stream_ingest(spark, str(tmp_path), loaded_dir)
    recording.compact_store(spark, str(tmp_path), store.root, loaded_dir)
    assert [row["timestamp"] for row in collect_dicts(store.table("trades"))] == [2**62]
    assert store.spent_batches(IngestedStore(spark, loaded_dir)) == [
        f"{loaded_dir}/trades_swap/batch=0"
    ]


@pytest.mark.parametrize("job", [recording.compact_store, ingest.daily_consolidate])
def test_slices_prune_date_partitions_and_push_down_filters(
    spark, tmp_path, capsys, job
):
    add_parquet_file(
        tmp_path,
        "trades",
        [trade(n, MIDNIGHT_MS + n // 1_000 * DAY_MS + n) for n in range(4_000)],
    )
    job(spark, str(tmp_path), str(tmp_path / "days"))
    [file] = stored_files(tmp_path, 1)
    bloom_filters = run_sql(
        f"SELECT path_in_schema FROM parquet_metadata('{file}') WHERE bloom_filter_length > 0",
        tmp_path,
    )
    assert (
        bloom_filters["path_in_schema"].to_pylist() == ["trade_key"]
        and file.stat().st_size < 50_000
    )

    corrupt_files(stored_files(tmp_path, 0, 3))
    id_range = ("id", 1_999, 2_001)
    time_range = ("time", MIDNIGHT_MS + DAY_MS, MIDNIGHT_MS + DAY_MS + 1_002)
    slices = [
        SeriesSlice("basalt", "BTC/USDT", "swap", *slice_range)
        for slice_range in (id_range, time_range, ("id", 5_000, 6_000))
    ]
    sliced_df = ingest.table_slice(
        spark, str(tmp_path / "days"), columns=["seq"], slices=slices
    )
    assert [row["seq"] for row in collect_dicts(sliced_df, "seq")] == [
        1_000,
        1_001,
        1_999,
        2_000,
        2_001,
    ]
    sliced_df.explain("formatted")
    assert "GreaterThanOrEqual(trade_key,1999)" in capsys.readouterr().out


def test_nightly_close_skips_other_archives_and_prunes_unrelated_partitions(
    spark, tmp_path
):
    def run_nightly_close(day_offset: int) -> dict[str, tuple]:
        summary = collect_dicts(
            ingest.nightly_close(
                spark,
                str(tmp_path),
                str(store_dir),
                date=DAY + dt.timedelta(day_offset),
            )
        )
        return {row["feed"]: (row["row_count"], row["patched_rows"]) for row in summary}

    def make_trade_lines(day_offset: int, *trade_ids: int) -> list[str]:
        return [
            f"{trade_id},100,1,100,{MIDNIGHT_MS + day_offset * DAY_MS},false"
            for trade_id in trade_ids
        ]

    def make_candle_line(minute: int) -> str:
        return f"0,1,1,1,5,0,{MIDNIGHT_MS + 2 * DAY_MS + minute * 60_000}"

    # Trade 22 is stored in the next day's partition. Trade 23 and one candle first appear in an earlier day's archives.
    day_by_trade_id = {1: 0, 11: 1, 21: 2, 22: 3, 41: 4}
    add_parquet_file(
        tmp_path,
        "trades",
        [trade(n, MIDNIGHT_MS + day * DAY_MS) for n, day in day_by_trade_id.items()],
    )
    add_parquet_file(
        tmp_path,
        "mark_price",
        [feed_row(day, MIDNIGHT_MS + day * DAY_MS, mark_price=1.0) for day in range(5)],
    )
    store_dir = tmp_path / "store"
    recording.compact_store(spark, str(tmp_path), str(store_dir))
    earlier_archives = [
        add_zip(tmp_path, "trades", 0, make_trade_lines(0, 1, 2)),
        add_zip(tmp_path, "candles", -1, [make_candle_line(1)]),
    ]
    earlier_archives.append(add_zip(tmp_path, "trades", -1, make_trade_lines(2, 23)))
    assert run_nightly_close(0) == {"trades": (2, 1), "mark_price": (1, 0)}

    corrupt_files(
        earlier_archives
        + [
            path
            for feed_dir in store_dir.glob("raw=*")
            for path in stored_files(feed_dir, 0, 1, 4)
        ]
    )
    add_zip(tmp_path, "trades", 2, make_trade_lines(2, 21, 22, 23, 24))
    add_zip(
        tmp_path,
        "candles",
        2,
        [make_candle_line(0), make_candle_line(1), make_candle_line(2)],
    )
    assert run_nightly_close(2) == {"trades": (2, 1), "mark_price": (2, 1)}
    partition_stats = collect_dicts(
        DailyFeedStore(spark, str(store_dir)).marks("trades"), "store_date"
    )
    assert [(row["row_count"], row["max_trade_id"]) for row in partition_stats] == [
        (2, 2),
        (1, 11),
        (2, 24),
        (1, 22),
        (1, 41),
    ]
    assert partition_stats[2]["min_seq"] < partition_stats[0]["min_seq"] < 0
