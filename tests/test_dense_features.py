"""Check that the feature sets shuffle dense feeds as packed rows without changing their results."""

from collections.abc import Callable
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame, SparkSession

from tickloom.features.bars import trade_flow_bars
from tickloom.features.flow import pressure_features
from tickloom.features.maker import maker_features
from tickloom.features.study import short_horizon_features
from tickloom.features.taker import taker_features
from tickloom.operators import asof


def make_feed_df(spark: SparkSession) -> DataFrame:
    """Build 12 minutes of synthetic spot and swap data, usable as any feed. Values sum without rounding error."""
    return spark.range(2_400).selectExpr(
        "id AS seq",
        "IF(id < 0, 'opal', 'basalt') AS exchange_id",
        "IF(id < 0, 'ETH/USDT', 'BTC/USDT') AS symbol",
        "IF(id % 3 = 0, 'spot', 'swap') AS mkt_type",
        "id * 300 AS timestamp",
        *(
            f"array({base}D + id DIV 4 % 7) AS {side}_prices"
            for side, base in (("bid", 100), ("ask", 101))
        ),
        *(
            f"array(1D + id % {period}, 2D) AS {side}_volumes"
            for side, period in (("bid", 5), ("ask", 11))
        ),
        "IF(id % 4 = 0, 'buy', 'sell') AS side",
        *(
            f"nullif(id % 13, 4) / 2 AS {name}"
            for name in ("price", "amount", "mark_price", "open_interest_amount")
        ),
    )


@pytest.fixture
def assert_packed(spark, monkeypatch) -> Callable:
    """Return a check that a feature set avoids the sort-based as-of join but produces the same rows."""

    def check(build_features: Callable[..., DataFrame]) -> None:
        stub_store = SimpleNamespace(spark=spark, table=lambda _: make_feed_df(spark))
        monkeypatch.setattr(
            asof, "_sorted_matches", sorted_join_spy := Mock(wraps=asof._sorted_matches)
        )
        actual = build_features(stub_store).orderBy("seq").collect()
        assert len(actual) == 1_600 and not sorted_join_spy.called
        monkeypatch.setattr(asof, "_packed_matches", lambda *_: None)
        assert actual == build_features(stub_store).orderBy("seq").collect()

    return check


def test_taker_features_use_packed_join(assert_packed):
    assert_packed(taker_features)


def test_study_features_use_packed_join(assert_packed):
    assert_packed(short_horizon_features)


def test_short_bars_are_partitioned_by_minute(spark, monkeypatch):
    expected = sorted(trade_flow_bars(make_feed_df(spark), (1, 2)).collect())
    monkeypatch.setattr("tickloom.operators.relational.TASK_ROWS", 100)
    actual = (
        trade_flow_bars(make_feed_df(spark), (1, 2))
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(row[:-1] for row in actual) == expected
    assignments = {
        (row["mkt_type"], -row["bar_end"] // 60_000, row["task"]) for row in actual
    }
    assert (
        len(assignments) == len({entry[:2] for entry in assignments})
        and len({task for *_, task in assignments}) > 3
    )


@pytest.mark.parametrize("features", [pressure_features, maker_features])
def test_entry_rule_features_use_packed_join(assert_packed, features):
    assert_packed(features)
