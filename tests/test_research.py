"""Edge case tests for score clipping, skewed quotes and training set labels."""

import itertools
import random
import statistics

import pytest
from pyspark.sql import functions as F

from tests.builders import collect_dicts, path
from tickloom.features.alpha import skewed_quotes
from tickloom.functions.scalar import clip
from tickloom.functions.time import MINUTE_MS
from tickloom.research.training import build_training_set


def test_clip_preserves_nulls(spark):
    clipped_df = path(spark, alpha=[None, -11, 3, 11]).withColumn(
        "alpha", clip(F.col("alpha"), 10)
    )
    assert [row["alpha"] for row in collect_dicts(clipped_df, "seq")] == [
        None,
        -10,
        3,
        10,
    ]


def test_quotes_are_skewed_by_alpha_and_withdrawn_at_the_inventory_limit(spark):
    scores_df = path(
        spark, mid_price=[1_000] * 3, maker_alpha=[10, 0, None], inventory=[0, 1, 0]
    )
    assert [
        (row["bid_quote"], row["ask_quote"])
        for row in collect_dicts(skewed_quotes(scores_df), "seq")
    ] == [(1_013, 1_125), (None, 1_005)]
    assert (
        collect_dicts(skewed_quotes(scores_df, spread=F.lit(10.0)), "seq")[0][
            "bid_quote"
        ]
        == 1_020
    )


def test_training_samples_use_only_complete_rows_and_require_a_full_holding_period(
    spark,
):
    minutes = [0, 1, 2, 6, 30, 50, 51, 65]
    mid_prices = [100, 100, 500, 100.13, 100, 100, 100, 100]
    features_df = path(
        spark,
        timestamp=[minute * MINUTE_MS for minute in minutes],
        **dict.fromkeys(["mid_price_swap", "best_bid", "best_ask"], mid_prices),
        mark_price=[None, 1, None, 1, 1, 1, 1, 1],
    )
    actual = collect_dicts(build_training_set(features_df), "seq")
    assert [
        (row["seq"], row["volatility_trigger"], row["end_seq"]) for row in actual
    ] == [(1, 1, 3), (5, 0, 7)]
    assert actual[0]["future_up_bps_5m"] == pytest.approx(13)
