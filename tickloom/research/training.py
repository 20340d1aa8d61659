"""Build labelled samples from feature rows and split them chronologically into train and test sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.scalar import first_match
from tickloom.functions.time import MINUTE_MS
from tickloom.operators.chain import min_gap_sample
from tickloom.operators.quantiles import order_statistics
from tickloom.operators.relational import filter_by_ids, drop_null_rows
from tickloom.operators.spans import with_anchor_extremes
from tickloom.operators.timeline import BY_INSTRUMENT
from tickloom.research.labels import SAMPLE_GAP_MS, ExcursionLabels, MoveLabels
from tickloom.schemas import INSTRUMENT_KEY
from tickloom.session import materialize, store

TARGET = "volatility_trigger"
TRAIN = "train"
TEST = "test"


def drop_incomplete_rows(features: DataFrame) -> DataFrame:
    """Drop taker feature rows with any null and store the rest as Parquet, since most readers need only a few columns.

    Dictionary encoding is disabled for non-string columns: the dictionary is slow to build, and any repeated values
    occur in runs that compression already handles.
    """
    write_options = {
        f"parquet.enable.dictionary#{name}": "false"
        for name, dtype in features.dtypes
        if dtype != "string"
    }
    return store(drop_null_rows(features), write_options)


def build_training_set(features: DataFrame) -> DataFrame:
    """Drop incomplete rows from the taker ``features`` and build labelled samples from the rest."""
    return build_labelled_samples(drop_incomplete_rows(features))


def build_labelled_samples(
    complete_features: DataFrame,
    gap_ms: int = SAMPLE_GAP_MS,
    move_labels: MoveLabels = MoveLabels(),
    excursion_labels: ExcursionLabels = ExcursionLabels(),
) -> DataFrame:
    """Sample the output of ``drop_incomplete_rows`` at least ``gap_ms`` apart, and label each sample.

    Labels are computed from complete rows only. A sample is dropped if its instrument's data does not cover the maximum
    holding period, or if there is no later quote within that period.
    """
    ticks = complete_features.select(
        "seq", *INSTRUMENT_KEY, "timestamp", "mid_price_swap", "best_bid"
    )
    last_timestamps = ticks.groupBy(*INSTRUMENT_KEY).agg(
        F.expr("max(timestamp) AS last_timestamp")
    )
    sampled_ticks = min_gap_sample(ticks, BY_INSTRUMENT, gap_ms).join(
        last_timestamps, list(INSTRUMENT_KEY)
    )
    full_horizon_ticks = sampled_ticks.filter(
        f"last_timestamp - timestamp >= {excursion_labels.max_hold_ms}"
    )
    samples = materialize(filter_by_ids(complete_features, full_horizon_ticks, "seq"))

    extremes = move_labels.extremes("mid_price_swap") | excursion_labels.extremes()
    return (
        with_anchor_extremes(samples, ticks, BY_INSTRUMENT, extremes, gap_ms)
        .filter("final IS NOT NULL")
        .selectExpr(
            *samples.columns,
            *move_labels.columns("mid_price_swap"),
            *excursion_labels.columns(),
        )
    )


def purged_split(
    samples: DataFrame,
    train_pct: int = 80,
    purge_ms: int = 5 * MINUTE_MS,
    move_labels: MoveLabels = MoveLabels(),
) -> DataFrame:
    """Add a ``cut_timestamp`` shared by all instruments and assign each sample to a ``split``.

    ``test`` starts at the cutoff and ``train`` ends ``purge_ms`` before it, so test data cannot leak into training
    labels; samples in between are ``purged``. The model targets low-volatility markets, so samples with a recent large
    move are marked ``active``. The default purge covers the move labels, but not the longer excursion labels.
    """
    samples = materialize(samples)
    timestamps = samples.selectExpr("0 AS pool", "timestamp AS value")
    cutoff_row = order_statistics(
        timestamps, ["pool"], {"cut": f"value_count * {train_pct} div 100"}
    ).first()
    split = first_match(
        [
            (
                "active",
                f"past_range_bps_{move_labels.minutes}m >= {move_labels.trigger_bps}D",
            ),
            (TEST, "timestamp >= cut_timestamp"),
            (TRAIN, f"timestamp < cut_timestamp - {purge_ms}"),
        ],
        otherwise="purged",
    )
    return samples.withColumn(
        "cut_timestamp", F.lit(cutoff_row and cutoff_row["value"]).cast("bigint")
    ).withColumn("split", split)


def label_balance(samples: DataFrame) -> DataFrame:
    """Return the count and ratio of positive samples: one row each for ``all``, ``train`` and ``test``, even if empty."""
    scope_filters = {
        "all": "true",
        TRAIN: f"split = '{TRAIN}'",
        TEST: f"split = '{TEST}'",
    }
    counts_sql = ", ".join(
        f"struct('{scope}' AS scope, count_if({predicate}) AS row_count, count_if({predicate} AND {TARGET} = 1) AS positives)"
        for scope, predicate in scope_filters.items()
    )
    return (
        samples.agg(F.expr(f"array({counts_sql}) AS scopes"))
        .selectExpr("inline(scopes)")
        .selectExpr("*", "try_divide(positives, row_count) AS positive_ratio")
    )
