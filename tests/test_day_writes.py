"""Check that write parallelism and Bloom filter sizes for daily partitions scale with row count."""

import pytest

from tests.builders import MIDNIGHT_MS, add_parquet_file, trade
from tickloom.functions.time import DAY_MS
from tickloom.sources.day_store import DailyFeedStore
from tickloom.sources.store import Store, bloom_filter_options


def test_sort_parallelism_scales_with_row_count(spark, tmp_path, monkeypatch):
    add_parquet_file(
        tmp_path,
        "trades",
        [trade(n, MIDNIGHT_MS + n // 20 * DAY_MS + n) for n in range(400)],
    )
    trades = Store(spark, str(tmp_path)).table("trades")
    store = DailyFeedStore(spark, str(tmp_path / "store"))
    monkeypatch.setattr("tickloom.operators.relational.TASK_ROWS", 20)
    store.append("trades", trades)
    task_ids = {
        file.name.split("-")[1]
        for file in tmp_path.glob("store/raw=trades/version=0/**/*.parquet")
    }
    assert len(task_ids) > 3 and sorted(store.table("trades").collect()) == sorted(
        trades.collect()
    )


@pytest.mark.parametrize(
    ("rows", "largest", "sizes"),
    [(None, 2**23, 13), (500_000, 2**21, 11), (10**9, 2**23, 13)],
)
def test_bloom_filter_size_and_candidates_are_capped_by_row_count(rows, largest, sizes):
    options = bloom_filter_options("id", rows)
    assert options["parquet.bloom.filter.max.bytes"] == str(largest)
    assert options["parquet.bloom.filter.candidates.number#id"] == str(sizes)
