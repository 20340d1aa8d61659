"""Write jobs must skip completed work, resume incomplete work, and leave their input unmodified."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import (
    DAY,
    MIDNIGHT_MS,
    add_parquet_file,
    make_archive_lines,
    book,
    collect_dicts,
    feed_row,
    make_df,
    trade,
)
from tickloom import cli
from tickloom.functions.time import DAY_MS
from tickloom.ingest.archives import official_trades
from tickloom.ingest.audit import reconcile_trades
from tickloom.ingest.consolidate import DayToClose
from tickloom.ingest.repair import Repair
from tickloom.plans import features, ingest, trading
from tickloom.session import materialize
from tickloom.sources.feeds import open_feeds
from tickloom.sources.lake import Lake
from tickloom.sources.scope import Scope, SeriesSlice
from tickloom.sources.store import Store


def official(*trade_ids: int, **archive_options) -> list[dict]:
    return make_archive_lines(
        (
            f"{trade_id},100,1,100,{MIDNIGHT_MS + trade_id},false"
            for trade_id in trade_ids
        ),
        **archive_options,
    )


def data_file_mtimes(directory) -> dict:
    return {
        path: path.stat().st_mtime_ns
        for path in directory.rglob("*.parquet")
        if path.is_file()
    }


def collect_seqs(df) -> list[int]:
    return sorted(row["seq"] for row in collect_dicts(df))


@pytest.fixture
def three_days(spark):
    """Trades for one series on three non-consecutive days, plus two series with a single day each."""
    multi_day_trades = [
        trade(seq, MIDNIGHT_MS + day * DAY_MS) for seq, day in [(1, 0), (2, 3), (3, 7)]
    ]
    return make_df(
        spark,
        "trades",
        [
            *multi_day_trades,
            trade(4, MIDNIGHT_MS + DAY_MS - 1, symbol="1E3 %2F:x/y"),
            trade(5, 0, symbol=""),
        ],
    )


def test_lake_reads_all_days_one_date_or_latest_available_days(
    spark, tmp_path, three_days
):
    root = str(tmp_path)
    assert Lake(spark, root, days=2).table("trades").count() == 0
    Lake(spark, root).write("trades", three_days)
    assert collect_dicts(
        Lake(spark, root).table("trades").drop("lake_date"), "seq"
    ) == collect_dicts(three_days, "seq")
    assert collect_seqs(Lake(spark, root, days=2).table("trades")) == [2, 3, 4, 5]
    assert collect_seqs(Lake(spark, root, date=DAY).table("trades")) == [1, 4]
    assert (
        collect_seqs(Lake(spark, root, date=dt.date(2000, 1, 1)).table("trades")) == []
    )


def test_lake_prunes_unselected_date_partitions(spark, tmp_path, three_days):
    Lake(spark, str(tmp_path)).write("trades", three_days)
    [oldest_file] = tmp_path.glob(
        f"feed=trades/*/*/*/symbol=BTC*/lake_date={DAY}/*.parquet"
    )
    oldest_file.write_bytes(b"deliberately not Parquet")
    assert collect_seqs(Lake(spark, str(tmp_path), days=2).table("trades")) == [
        2,
        3,
        4,
        5,
    ]


def test_row_numbers_follow_time_order_across_recent_days(spark, tmp_path, three_days):
    ties_df = make_df(
        spark,
        "trades",
        [trade(9, MIDNIGHT_MS + 3 * DAY_MS), trade(0, MIDNIGHT_MS + 7 * DAY_MS + 1)],
    )
    Lake(spark, str(tmp_path)).write("trades", three_days.union(ties_df))
    numbered_rows = collect_dicts(Lake(spark, str(tmp_path), days=2).numbered("trades"))
    assert {row["seq"]: row["row_no"] for row in numbered_rows} == {
        2: 0,
        9: 1,
        3: 2,
        0: 3,
        4: 0,
        5: 0,
    }


def test_scopes_select_same_rows_from_raw_tables_and_lake(spark, tmp_path, three_days):
    raw_dir = str(tmp_path / "raw")
    lake_dir = str(tmp_path / "lake")
    Store(spark, raw_dir).append("trades", three_days)
    Lake(spark, lake_dir).write("trades", three_days)
    cases = {
        Scope(days=2): [2, 3, 4, 5],
        Scope(date=DAY): [1, 4],
        Scope(("basalt", "opal"), ("BTC/USDT", ""), days=1): [3, 5],
        Scope(("opal",)): [],
    }
    for root in (raw_dir, lake_dir):
        assert {
            scope: collect_seqs(open_feeds(spark, root, scope).table("trades"))
            for scope in cases
        } == cases


def test_time_slices_are_half_open_and_id_slices_are_inclusive_and_numeric(
    spark, tmp_path
):
    ids = ["8", "9", "010", "100", "101", "+50", "5e1", "٥٠", "50\n", "9" * 19]
    add_parquet_file(
        tmp_path,
        "trades",
        [trade(n, n, trade_id=trade_id) for n, trade_id in enumerate(ids)],
    )
    add_parquet_file(tmp_path, "trades", [trade(50, 2, mkt_type="spot")])

    def collect_slice_seqs(*span) -> list[int]:
        return collect_seqs(
            ingest.table_slice(
                spark,
                str(tmp_path),
                slices=[SeriesSlice("basalt", "BTC/USDT", "swap", *span)],
            )
        )

    assert (
        collect_slice_seqs("id", 9, 100),
        collect_slice_seqs("time", 2, 4),
        collect_slice_seqs("time", 4, 4),
    ) == ([1, 2, 3], [2, 3], [])


def test_cli_accepts_scope_or_slices_and_requires_output(spark, tmp_path, capsys):
    add_parquet_file(
        tmp_path,
        "orderbook",
        [
            book(1, MIDNIGHT_MS),
            book(2, MIDNIGHT_MS - 1),
            book(3, MIDNIGHT_MS, symbol="ETH/USDT"),
        ],
    )
    options_by_job = {
        "book_metrics": ["--symbols", "BTC/USDT", "--date", str(DAY)],
        "table_slice": [
            "--table",
            "orderbook",
            "--slices",
            f"basalt,BTC/USDT,swap,time,{DAY},{MIDNIGHT_MS + 1}",
        ],
    }
    for job, options in options_by_job.items():
        cli.main([job, str(tmp_path), *options, "--save", str(tmp_path / job)])
        assert collect_seqs(spark.read.parquet(str(tmp_path / job))) == [1]
    with pytest.raises(SystemExit):
        cli.main(["daily_consolidate", str(tmp_path)])
    assert "required: --output" in capsys.readouterr().err


def test_existing_partitions_are_skipped_unless_overwritten(
    spark, tmp_path, three_days
):
    lake = Lake(spark, str(tmp_path))
    lake.write("trades", three_days)
    new_trades_df = make_df(
        spark, "trades", [trade(10, MIDNIGHT_MS + 5), trade(11, MIDNIGHT_MS + DAY_MS)]
    )
    lake.write("trades", new_trades_df)
    assert collect_seqs(lake.table("trades")) == [1, 2, 3, 4, 5, 11]
    lake.write("trades", new_trades_df, overwrite=True)
    assert collect_seqs(lake.table("trades")) == [2, 3, 4, 5, 10, 11]
    superseded_files = [
        pq.ParquetFile(row["path"].removeprefix("file:"))
        for row in collect_dicts(lake.superseded("trades"))
    ]
    assert sorted(file.read()["seq"].to_pylist() for file in superseded_files) == [
        [1],
        [11],
    ]


def test_lake_reads_current_versions_when_partitions_exceed_literal_limit(
    spark, tmp_path, three_days, monkeypatch
):
    monkeypatch.setattr("tickloom.operators.relational.MAX_LITERALS", 1)
    Lake(spark, str(tmp_path)).write("trades", three_days)
    Lake(spark, str(tmp_path)).write(
        "trades", make_df(spark, "trades", [trade(9, MIDNIGHT_MS)]), refresh=True
    )
    assert collect_seqs(Lake(spark, str(tmp_path)).table("trades")) == [2, 3, 4, 5, 9]
    assert collect_seqs(Lake(spark, str(tmp_path), days=1).table("trades")) == [3, 4, 5]


def test_partial_commit_is_ignored_on_read_and_retried_on_write(
    spark, tmp_path, three_days
):
    lake = Lake(spark, str(tmp_path))
    lake.write("trades", three_days.filter("seq > 1"))
    partition_path = (
        f"version=1/exchange_id=basalt/mkt_type=swap/symbol=BTC%2FUSDT/lake_date={DAY}"
    )
    for directory in (
        tmp_path / "feed=trades" / name for name in (partition_path, "_marks/version=1")
    ):
        directory.mkdir(parents=True)
        (directory / "part-0.parquet").write_bytes(b"deliberately half a file")
    assert collect_seqs(lake.table("trades")) == [2, 3, 4, 5]
    assert lake.write("trades", three_days).count() == 1
    assert collect_seqs(lake.table("trades")) == [1, 2, 3, 4, 5]


def test_failed_export_commits_no_partitions_and_can_be_rerun(
    spark, tmp_path, three_days
):
    lake = Lake(spark, str(tmp_path))
    with pytest.raises(PySparkException, match="stopped"):
        lake.write(
            "trades",
            materialize(three_days).withColumn(
                "price", F.expr("IF(seq = 3, raise_error('stopped'), 1D)")
            ),
        )
    assert lake.partitions("trades").count() == 0
    lake.write("trades", three_days)
    assert collect_seqs(lake.table("trades")) == [1, 2, 3, 4, 5]


def test_large_partition_is_split_into_sorted_files(spark, tmp_path):
    trades_df = make_df(
        spark,
        "trades",
        (trade(seq, MIDNIGHT_MS + seq * 7919 % 1_000) for seq in range(1_000)),
    )
    Lake(spark, str(tmp_path), rows_per_file=100).write("trades", trades_df)
    timestamps_per_file = [
        pq.ParquetFile(path).read()["timestamp"].to_pylist()
        for path in tmp_path.rglob("lake_date=*/*.parquet")
    ]
    assert len(timestamps_per_file) > 1 and sum(map(len, timestamps_per_file)) == 1_000
    assert all(timestamps == sorted(timestamps) for timestamps in timestamps_per_file)


def test_repair_interrupted_after_staging_inserts_each_trade_once(
    spark, tmp_path, monkeypatch
):
    stored_trades = [
        trade(1, MIDNIGHT_MS),
        trade(2, 0, price=None),
        trade(3, MIDNIGHT_MS, mkt_type="spot"),
    ]
    add_parquet_file(tmp_path / "raw", "trades", stored_trades)
    mtimes_before = data_file_mtimes(tmp_path / "raw")
    store = Store(
        spark, str(tmp_path / "copy"), base=Store(spark, str(tmp_path / "raw"))
    )
    repair = Repair(
        store,
        make_df(spark, "archive_lines", official(1, 2, 3, 3, 10)),
        str(tmp_path / "patches"),
    )

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Store, "append", interrupt)
        repair.trades()
    assert list(
        (tmp_path / "patches").glob(
            f"trades/*/archive_date={DAY}/symbol=BTC%2FUSDT/*.parquet"
        )
    )

    assert sorted(row["trade_id"] for row in collect_dicts(repair.trades())) == [
        "10",
        "3",
    ]
    assert repair.trades().count() == 0
    assert (
        len(set(collect_seqs(store.table("trades"))))
        == store.table("trades").count()
        == 5
    )
    assert data_file_mtimes(tmp_path / "raw") == mtimes_before


def test_audit_fails_when_duplicate_masks_missing_trade(spark):
    ids = ["1", "2", "2", "4", "5", "6", "x"]
    stored_trades = [
        trade(
            n,
            0,
            mkt_type="spot",
            trade_id=trade_id,
            price=None if trade_id == "5" else 100 + 1e-10,
        )
        for n, trade_id in enumerate(ids)
    ]
    archive_df = make_df(
        spark, "archive_lines", official(1, 2, 3, 4, 5, mkt_type="spot")
    )
    [audit_row] = collect_dicts(
        reconcile_trades(
            official_trades(archive_df), make_df(spark, "trades", stored_trades)
        )
    )
    expected_counts = {
        "official_rows": 5,
        "stored_rows": 5,
        "missing_ids": 1,
        "extra_ids": 0,
        "repeated_rows": 1,
        "mismatched_ids": 1,
    }
    assert audit_row.items() >= {**expected_counts, "passed": False}.items()


def test_close_dates_account_for_each_venues_archive_delay():
    today = DAY + dt.timedelta(days=1)
    two_days_ago = DAY - dt.timedelta(days=1)
    assert (
        DayToClose(today).dates
        == DayToClose(today, requested=today).dates
        == [two_days_ago, DAY]
    )
    assert DayToClose(today, requested=DAY).dates == [DAY]


def test_nightly_close_resumes_between_stages_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    raw_dir = tmp_path / "raw"
    output = tmp_path / "out"
    add_parquet_file(
        raw_dir,
        "trades",
        [
            trade(1, MIDNIGHT_MS + 1),
            trade(7, MIDNIGHT_MS - 1),
            trade(8, MIDNIGHT_MS + DAY_MS),
        ],
    )
    candles = make_archive_lines(
        [f"0,1,1,1,5,0,{MIDNIGHT_MS + 59_999}"], 100, kind="candles"
    )
    add_parquet_file(
        raw_dir,
        "archive_lines",
        official(1, 2)
        + candles
        + official(9, first_id=200, archive_date=dt.date(2025, 1, 1)),
    )

    def run_nightly_close():
        report = collect_dicts(
            ingest.nightly_close(spark, str(raw_dir), str(output)), "feed"
        )
        return [
            (row["feed"], row["lake_date"], row["row_count"], row["patched_rows"])
            for row in report
        ]

    def interrupt(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Lake, "write", interrupt)
        run_nightly_close()
    assert run_nightly_close() == [("mark_price", DAY, 1, 1), ("trades", DAY, 2, 1)]
    mtimes_before = data_file_mtimes(output)
    assert run_nightly_close() == [("mark_price", DAY, 1, 1), ("trades", DAY, 2, 1)]
    assert data_file_mtimes(output) == mtimes_before


def test_nightly_close_completes_partially_exported_day(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    lake_dir = tmp_path / "lake"
    add_parquet_file(
        raw_dir,
        "trades",
        [
            trade(1, MIDNIGHT_MS + 1),
            trade(6, MIDNIGHT_MS - 1),
            trade(7, MIDNIGHT_MS, symbol="ETH/USDT"),
        ],
    )
    ingest.daily_consolidate(spark, str(raw_dir), str(lake_dir))
    mtimes_before = data_file_mtimes(lake_dir)
    add_parquet_file(
        raw_dir, "trades", [trade(2, MIDNIGHT_MS + 2), trade(8, MIDNIGHT_MS + DAY_MS)]
    )
    other_archive = {"archive_date": dt.date(2025, 1, 1)}
    earlier_lines = official(4, first_id=1, **other_archive)
    later_lines = official(5, first_id=200, **other_archive)
    malformed_lines = make_archive_lines(["3,,1,1,1,false"], 2, **other_archive)
    add_parquet_file(
        raw_dir,
        "archive_lines",
        earlier_lines
        + malformed_lines
        + official(1, 2, 3, 4, 5, first_id=100)
        + later_lines,
    )

    report = collect_dicts(
        ingest.nightly_close(spark, str(raw_dir), str(tmp_path / "out"), str(lake_dir)),
        "symbol",
    )
    assert [(row["row_count"], row["patched_rows"]) for row in report] == [
        (4, 2),
        (1, 0),
    ]
    assert sorted(
        row["trade_id"]
        for row in collect_dicts(Lake(spark, str(lake_dir)).table("trades"))
    ) == list("123567")
    commit_markers = collect_dicts(
        Lake(spark, str(lake_dir)).marks("trades"), "symbol", "lake_date"
    )
    assert [row["version"] for row in commit_markers] == [
        0,
        1,
        0,
    ] and mtimes_before.items() <= data_file_mtimes(lake_dir).items()


def test_export_writes_finished_days_once_and_skips_current_day(spark, tmp_path):
    venue_days = [
        (venue, day) for venue in ("basalt", "opal") for day in (-2, -1, 0, 1)
    ]
    add_parquet_file(
        tmp_path,
        "trades",
        [
            trade(n, MIDNIGHT_MS + d * DAY_MS, exchange_id=v)
            for n, (v, d) in enumerate(venue_days)
        ],
    )

    def run_export(**options) -> list[tuple]:
        report = collect_dicts(
            ingest.finished_day_export(
                spark, str(tmp_path), str(tmp_path / "lake"), **options
            )
        )
        return sorted(
            (row["exchange_id"], (row["lake_date"] - DAY).days, row["run_no"])
            for row in report
        )

    assert run_export(venues=["opal"], catch_up=False) == [("opal", -1, 1)]
    assert run_export() == [
        ("basalt", -2, 2),
        ("basalt", -1, 2),
        ("basalt", 0, 1),
        ("opal", -2, 2),
    ]
    mtimes_before = data_file_mtimes(tmp_path)
    assert run_export() == [] and data_file_mtimes(tmp_path) == mtimes_before


def test_feature_jobs_on_lake_match_raw_tables_and_prune_depth_columns(
    spark, tmp_path, capsys
):
    raw_dir = tmp_path / "raw"
    lake_dir = str(tmp_path / "lake")
    add_parquet_file(
        raw_dir,
        "orderbook",
        [book(1, MIDNIGHT_MS - 5, mkt_type="spot", bid=99.0), book(2, MIDNIGHT_MS + 5)],
    )
    add_parquet_file(
        raw_dir, "mark_price", [feed_row(1, MIDNIGHT_MS, mark_price=100.25)]
    )
    ingest.daily_consolidate(spark, str(raw_dir), lake_dir)
    [lake_row] = collect_dicts(features.basis_premium(spark, lake_dir))
    assert [lake_row] == collect_dicts(features.basis_premium(spark, str(raw_dir)))
    assert (lake_row["basis"], lake_row["premium_discount"]) == (0.5, 0.25)
    features.last_price_bars(spark, lake_dir).explain("formatted")
    assert "bid_prices" not in capsys.readouterr().out


def test_record_orders_rerun_appends_only_new_events(spark, tmp_path):
    def make_order_event(event_id: int) -> dict:
        return {
            "event_id": event_id,
            "timestamp": 0,
            "kind": "order",
            "ord": {"id": "a", "price": 0.0, "average": 5.0},
        }

    for event_id in (1, 2):
        add_parquet_file(
            tmp_path / "raw", "executor_events", [make_order_event(event_id)]
        )
        orders_df = trading.record_orders(
            spark, str(tmp_path / "raw"), str(tmp_path / "out")
        )
    assert [
        (row["event_id"], row["price"]) for row in collect_dicts(orders_df, "event_id")
    ] == [(1, 5), (2, 5)]
