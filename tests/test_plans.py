"""Tests for the physical plan properties that keep jobs fast on large, skewed data."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.builders import DAY
from tickloom.ingest.consolidate import DayToClose
from tickloom.operators import relational
from tickloom.operators.asof import Feed, asof_join
from tickloom.operators.rolling import (
    with_rolling_columns,
    with_window_extremes,
    with_window_moments,
)
from tickloom.operators.running import number_rows
from tickloom.operators.timeline import Timeline
from tickloom.plans import features, ingest, research, trading
from tickloom.session import get_shared_dir, store, store_result
from tickloom.sources import files
from tickloom.sources.scope import Scope
from tickloom.sources.store import Store

BY_KEY = Timeline(("key",), max_chunk_rows=20_000)


def explain_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: number_rows(df, BY_KEY),
        lambda df: asof_join(df, [Feed("match", df, "value")], BY_KEY),
        lambda df: with_window_extremes(df, BY_KEY, "value", 300_000),
        lambda df: with_window_moments(df, BY_KEY, "value", 3_600_000),
        lambda df: with_rolling_columns(
            df,
            ["key"],
            lambda window: {"previous": F.lag("value").over(window)},
            before=1,
        ),
    ],
)
@pytest.mark.parametrize("ms_per_tick", [500, 0.00001])
def test_single_series_is_distributed_across_all_partitions_even_within_one_millisecond(
    spark, operator, ms_per_tick
):
    ticks_df = spark.range(100_000).selectExpr(
        "sign(id + 1) AS key",
        f"bigint(id * {ms_per_tick}) AS timestamp",
        "id AS seq",
        "id AS row_no",
        "id / 7 AS value",
    )
    result_df = operator(ticks_df)
    all_columns_hash = F.max(F.hash(*result_df.columns))
    partitions = (
        result_df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("rows"), all_columns_hash)
        .collect()
    )
    assert (
        len(partitions) == 3
        and max(partition["rows"] for partition in partitions) < 60_000
    )


def test_predicate_pushdown_and_column_pruning(spark, data_dir, capsys):
    labels_plan = explain_plan(research.range_and_move_labels(spark, data_dir), capsys)
    assert "EqualTo(mkt_type,swap)" in labels_plan and "nonce" not in labels_plan
    bars_plan = explain_plan(features.trade_flow_bars(spark, data_dir), capsys)
    assert "GreaterThan(price,0.0)" in bars_plan and "trade_id" not in bars_plan
    close_plan = explain_plan(
        DayToClose(DAY).select(Store(spark, data_dir).table("trades")), capsys
    )
    assert "GreaterThanOrEqual(timestamp," in close_plan


def test_scope_and_slice_filters_are_pushed_down(spark, data_dir, capsys):
    scope_plan = explain_plan(
        features.book_metrics(spark, data_dir, Scope(["opal"], ["A/B", "C/D"], DAY)),
        capsys,
    )
    assert all(
        predicate in scope_plan
        for predicate in (
            "EqualTo(exchange_id,opal)",
            "In(symbol,",
            "LessThan(timestamp,",
        )
    )
    slice_plan = explain_plan(ingest.table_slice(spark, data_dir), capsys)
    assert all(
        predicate in slice_plan
        for predicate in (
            "EqualTo(symbol,BTC/USDT)",
            "EqualTo(mkt_type,spot)",
            "LessThan(time",
        )
    )


@pytest.mark.parametrize(
    "job",
    [trading.exit_reason_counts, trading.order_fill_match, trading.required_margin],
)
def test_account_filter_is_pushed_down_and_preserves_matching_rows(
    spark, data_dir, capsys, job
):
    all_rows = job(spark, data_dir).collect()
    account_id = all_rows[0]["account_id"]
    filtered_df = job(spark, data_dir, account_ids=[account_id])
    assert f"EqualTo(account_id,{account_id})" in explain_plan(filtered_df, capsys)
    expected = [row for row in all_rows if row["account_id"] == account_id]
    assert len(expected) < len(all_rows) and sorted(
        map(repr, filtered_df.collect())
    ) == sorted(map(repr, expected))


def test_lookups_return_the_same_rows_above_the_broadcast_limit(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 0)
    df = spark.range(100)
    lookup_df = spark.range(0, 200, 40)
    for matched_df in (
        relational.filter_by_ids(df, lookup_df, "id"),
        relational.lookup_join(df, lookup_df, ["id"]),
    ):
        assert "Broadcast" not in explain_plan(matched_df, capsys) and sorted(
            row["id"] for row in matched_df.collect()
        ) == [0, 40, 80]


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (features.book_metrics, 0),
        (ingest.normalize_trade_archives, 0),
        (trading.required_margin, 0),
        (features.book_ofi_bars, 1),
        (features.trailing_ofi, 1),
        (research.range_and_move_labels, 1),
        (ingest.dedup_trades, 1),
    ],
)
def test_jobs_have_no_unnecessary_shuffles(spark, data_dir, capsys, job, shuffles):
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange",
                explain_plan(job(spark, data_dir), capsys),
                re.MULTILINE,
            )
        )
        == shuffles
    )


def test_json_is_parsed_once_per_row(spark, data_dir, capsys):
    for job in (ingest.validate_messages, trading.exit_reason_counts):
        assert explain_plan(job(spark, data_dir), capsys).count("parseJson") == 1


def test_store_result_deletes_intermediate_files_but_keeps_its_input(spark):
    input_df = store(spark.range(5))
    intermediate_dfs = []
    result_df = store_result(
        lambda: intermediate_dfs.append(store_result(lambda: input_df.filter("id > 0")))
        or intermediate_dfs[0].filter("id < 4")
    )
    assert (input_df.count(), result_df.count()) == (5, 3)
    assert not any(
        files.exists(spark, path) for path in intermediate_dfs[0].inputFiles()
    )


def test_cluster_requires_a_shared_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared"
    get_shared_dir(mock_spark)
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")
