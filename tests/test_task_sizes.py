"""Larger inputs must produce more tasks rather than larger tasks, without changing the results."""

from collections.abc import Callable
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.features import bars, volatility
from tickloom.operators import relational, rolling
from tickloom.operators.asof import Feed, asof_join
from tickloom.operators.ranks import with_mean_ranks
from tickloom.operators.running import number_rows
from tickloom.operators.timeline import BY_INSTRUMENT, Timeline
from tickloom.plans import research
from tickloom.research import labels, training
from tickloom.streaming import health

TASK_ROWS = 500


def make_ticks(spark: SparkSession, num_rows: int = 12_000) -> DataFrame:
    """Build one synthetic series with a row every ten seconds, usable as both quotes and trades."""
    prices = (
        f"100D + id * 7 % 11 AS {name}"
        for name in ("best_bid", "best_ask", "mid_price", "price")
    )
    volumes = (
        f"1D + id % {3 + n} AS {name}"
        for n, name in enumerate(("bid_volume", "ask_volume", "amount"))
    )
    series_keys = (
        f"string(sign(id + 1)) AS {name}"
        for name in ("exchange_id", "symbol", "mkt_type")
    )
    side = "IF(id % 3 = 0, 'buy', 'sell') AS side"
    return spark.range(num_rows).selectExpr(
        "id AS seq", *series_keys, "id * 10000 AS timestamp", *prices, *volumes, side
    )


@pytest.fixture
def assert_split(monkeypatch) -> Callable:
    """Assert that a small task row limit preserves the result and keeps each partition under 1/8 of the rows."""

    def check(build_df: Callable[[], DataFrame]) -> None:
        expected = sorted(build_df().collect())
        monkeypatch.setattr(
            "tickloom.operators.relational.TASK_ROWS", TASK_ROWS, raising=False
        )
        actual = build_df().withColumn("task", F.spark_partition_id()).collect()
        partition_ids = [row["task"] for row in actual]
        assert sorted(row[:-1] for row in actual) == expected
        assert max(map(partition_ids.count, set(partition_ids))) < len(actual) / 8

    return check


def test_order_flow_bars_are_partitioned_by_row_count(spark, assert_split):
    assert_split(
        lambda: bars.order_flow_bars(bars.with_order_flow_steps(make_ticks(spark)))
    )


def test_window_moments_are_partitioned_by_row_count(spark, assert_split):
    assert_split(
        lambda: rolling.with_window_moments(
            make_ticks(spark), BY_INSTRUMENT, "best_bid", 3_600_000
        )
    )


def test_running_aggregates_are_partitioned_by_row_count(spark, assert_split):
    assert_split(lambda: number_rows(make_ticks(spark), BY_INSTRUMENT))


def test_rolling_hour_stats_are_partitioned_by_row_count(spark, assert_split):
    quotes = make_ticks(spark).withColumn("symbol", F.expr("string(seq DIV 120)"))
    assert_split(lambda: volatility.rolling_hour_stats(quotes))


def test_regime_study_returns_same_thresholds_with_more_tasks(spark, monkeypatch):
    quotes = make_ticks(spark, 3_000)
    monkeypatch.setattr(research, "_swap_quotes", lambda *_: quotes)
    expected = research.volatility_regime_study(spark, "").collect()
    monkeypatch.setattr(
        relational, "tasks_for", mock_tasks_for := Mock(return_value=16)
    )
    assert research.volatility_regime_study(spark, "").collect() == expected != []
    assert [call.args[1] for call in mock_tasks_for.call_args_list] == [
        6_000,
        3_000,
        3_000,
    ]


def test_messages_are_preaggregated_before_sessionization(spark):
    messages = make_ticks(spark, 9_000).withColumn(
        "local_timestamp", F.expr("seq + IF(seq < 4000, 0, 120000)")
    )
    actual = (
        health.preaggregate_messages(messages.coalesce(1), 120_000)
        .select("local_timestamp", "messages")
        .collect()
    )
    assert sorted(actual) == [(0, 4_000), (3_999, 0), (124_000, 5_000), (128_999, 0)]


def test_mean_ranks_are_partitioned_by_row_count(spark, assert_split):
    df = make_ticks(spark, 4_000).selectExpr(
        "seq", "side", "price", "nullif(amount, 2D) AS amount", "sin(seq) AS wave"
    )
    assert_split(
        lambda: with_mean_ranks(
            df, ["side"], {"price": "a", "amount": "b", "wave": "c"}, max_join_ties=200
        )
    )


def test_window_extremes_are_partitioned_by_row_count(spark, assert_split):
    assert_split(
        lambda: rolling.with_window_extremes(
            make_ticks(spark), BY_INSTRUMENT, "mid_price", 300_000
        )
    )


def test_trade_flow_bars_are_partitioned_by_row_count(spark, assert_split):
    assert_split(lambda: bars.trade_flow_bars(make_ticks(spark)))


def test_range_and_move_labels_are_partitioned_by_row_count(spark, assert_split):
    assert_split(lambda: labels.with_move_labels(make_ticks(spark)))


def test_asof_join_is_partitioned_by_row_count(spark, assert_split):
    buys = Feed("bought_at", make_ticks(spark).filter("side = 'buy'"), "price")
    assert_split(
        lambda: asof_join(make_ticks(spark), [buys], BY_INSTRUMENT, numbered=True)
    )


def test_volatility_feed_reads_quotes_once(spark):
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda price: read_count.add(1) or price, "double")
    volatility.volatility_feed(
        make_ticks(spark, 300).withColumn("mid_price", counting_udf("mid_price"))
    )
    assert read_count.value == 300


def test_window_extremes_do_not_duplicate_passthrough_columns_in_shuffle(spark, capsys):
    actual = rolling.with_window_extremes(
        make_ticks(spark, 300), BY_INSTRUMENT, "mid_price", 300_000
    )
    assert (
        sorted(actual.select(make_ticks(spark).columns).collect())
        == make_ticks(spark, 300).collect()
    )
    actual.explain("formatted")
    shuffle_input = capsys.readouterr().out.split(") Exchange\n")[1].splitlines()[0]
    assert "mid_price" in shuffle_input and "bid_volume" not in shuffle_input


def test_asof_join_seeds_use_hash_aggregate_with_boundary_timestamps_and_ties(
    spark, capsys
):
    boundary = 2**31
    schema = "key INT, timestamp BIGINT, seq BIGINT, value DOUBLE"
    sort_keys = [
        (-1, 7),
        (boundary - 1, 2**40),
        (boundary, -1),
        (boundary, 2**32 - 1),
        (boundary, 2**32),
        (boundary + 1, -5),
    ]
    updates = [
        (key, *sort_key, None if n % 2 else float(n))
        for key in range(6)
        for n, sort_key in enumerate(sort_keys[: key + 1])
    ]
    left = spark.createDataFrame([(key, 10**12, 0, 0.0) for key in range(6)], schema)
    feed = Feed("match", spark.createDataFrame(updates, schema), ["seq", "value"])
    actual = asof_join(left, [feed], Timeline(("key",), has_bursts=False))
    expected = [
        (key, seq, None if key % 2 else float(key))
        for key, (_, seq) in enumerate(sort_keys)
    ]
    assert sorted(actual.select("key", "match.*").collect()) == expected
    actual.explain()
    assert any(
        "HashAggregate" in line and "partial_max_by" in line
        for line in capsys.readouterr().out.splitlines()
    )


def test_drop_incomplete_rows_dictionary_encodes_only_identifier_columns(spark):
    complete_df = training.drop_incomplete_rows(
        quotes := make_ticks(spark, 300).select("symbol", "mid_price").coalesce(1)
    )
    assert complete_df.collect() == quotes.collect()
    row_group = pq.read_metadata(urlparse(complete_df.inputFiles()[0]).path).row_group(
        0
    )
    assert [row_group.column(n).has_dictionary_page for n in range(2)] == [True, False]
