"""Compute live features, the latest state per instrument, and entry signals from the message bus.

Each message is applied exactly once, in ``msg_id`` order per instrument, regardless of how it is delivered. When one
arrives late, later rows are recomputed and supersede the old ones, so read the outputs through the tables defined here.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.features import live
from tickloom.operators.chain import min_gap_sample
from tickloom.operators.relational import first_per_key, union_all
from tickloom.operators.running import highest, running
from tickloom.operators.timeline import Timeline, range_partition_and_sort
from tickloom.research.signals import EdgeRule, edge_entries
from tickloom.schemas import INSTRUMENT_KEY
from tickloom.session import run_concurrently, materialize
from tickloom.sources.batch_tables import RevisableTable, SnapshotTable
from tickloom.sources.bus import MessageBus
from tickloom.sources.store import conform_to_schema
from tickloom.streaming.runner import StreamRunConfig
from tickloom.streaming.windows import LiveWindows, MicroBatchResult

MAX_FEATURE_AGE_MS = 3_000
SIGNAL_PAUSE_MS = 3_000

_FEATURE_SCHEMA = ", ".join(f"{name} DOUBLE" for name in live.FEATURES)
_SIGNAL_INPUTS = ("swap_obi_l1", "spot_obi_l1", "swap_ob_ofi_1s", "swap_trade_flow_1s")


def feature_table(spark: SparkSession, root: str) -> RevisableTable:
    """Return the output table of ``journal_features``."""
    base_schema = "msg_id BIGINT, exchange_id STRING, symbol STRING, feature_ts BIGINT"
    return RevisableTable(
        spark, root, f"{base_schema}, {_FEATURE_SCHEMA}", INSTRUMENT_KEY, "msg_id"
    )


def state_table(spark: SparkSession, root: str) -> SnapshotTable:
    """Return the output table of ``track_latest_state``."""
    base_schema = "exchange_id STRING, symbol STRING, msg_id BIGINT, feature_ts BIGINT, is_fresh BOOLEAN"
    return SnapshotTable(spark, root, f"{base_schema}, {_FEATURE_SCHEMA}")


def signal_table(spark: SparkSession, root: str) -> RevisableTable:
    """Return the output table of ``emit_signals``."""
    schema = """msg_id BIGINT, exchange_id STRING, symbol STRING, signal_ts BIGINT, side STRING, action STRING,
        expected_edge_bps DOUBLE, cost_bps DOUBLE, confidence DOUBLE, notional_usd DOUBLE, reason STRING"""
    return RevisableTable(spark, root, schema, INSTRUMENT_KEY, "msg_id")


def journal_features(
    bus: MessageBus,
    output_path: str,
    run_config: StreamRunConfig,
    symbols: Collection[str] | None = None,
    origin: DataFrame | None = None,
) -> StreamingQuery:
    """Append the features as of each message, optionally filtered by ``symbols`` or starting from an ``origin``."""
    output_table = feature_table(bus.spark, output_path)
    return LiveWindows(bus, run_config, symbols, origin).start(
        lambda batch: batch.rewind.publish(batch.features, output_table)
    )


def track_latest_state(
    bus: MessageBus, output_path: str, run_config: StreamRunConfig
) -> StreamingQuery:
    """Maintain one row with the latest features and a freshness flag for each instrument that has a valid message.

    Freshness is measured against the latest publish time on the bus, so replaying old messages gives the same result.
    """
    windows = LiveWindows(bus, run_config)
    output_table = windows.snapshots(
        output_path, state_table(bus.spark, output_path).schema
    )
    clock_table = windows.snapshots(f"{run_config.progress}/clock", "now BIGINT")

    def publish_batch(batch: MicroBatchResult) -> None:
        timestamps = [
            batch.published_ms,
            *(ts for (ts,) in clock_table.before(batch.batch_id).collect()),
        ]
        now = F.lit(max((ts for ts in timestamps if ts is not None), default=None))
        candidates = union_all(
            [
                batch.features,
                batch.rewind.carried(output_table.before),
                batch.messages.select(*INSTRUMENT_KEY),
            ]
        )
        latest_df = first_per_key(
            candidates.filter("symbol IS NOT NULL"),
            INSTRUMENT_KEY,
            ["msg_id IS NULL", "~msg_id"],
        )
        is_fresh = (now - F.col("feature_ts") <= MAX_FEATURE_AGE_MS).eqNullSafe(True)
        run_concurrently(
            bus.spark,
            lambda: output_table.write(
                latest_df.withColumn("is_fresh", is_fresh), batch.batch_id
            ),
            lambda: clock_table.write(
                bus.spark.range(1, numPartitions=1).withColumn("now", now),
                batch.batch_id,
            ),
        )

    return windows.start(publish_batch)


def emit_signals(
    bus: MessageBus,
    output_path: str,
    run_config: StreamRunConfig,
    rule: EdgeRule = EdgeRule(),
) -> StreamingQuery:
    """Append a long entry signal whenever fresh features satisfy ``rule``, subject to a per-instrument cooldown."""
    windows = LiveWindows(bus, run_config)
    output_table = signal_table(bus.spark, output_path)
    last_signals_table = windows.snapshots(
        f"{run_config.progress}/last_signals", output_table.schema
    )
    reason_format = " ".join(f"{name}=%.4f" for name in _SIGNAL_INPUTS)
    reason_expr = f"format_string('{reason_format}', {', '.join(_SIGNAL_INPUTS)})"
    signal_exprs = (
        "published_ms AS signal_ts",
        "'long' AS side",
        "'open' AS action",
        f"{reason_expr} AS reason",
    )

    def publish_batch(batch: MicroBatchResult) -> None:
        fresh_features = batch.features.filter(
            f"published_ms - feature_ts <= {MAX_FEATURE_AGE_MS}"
        )
        entries = conform_to_schema(
            edge_entries(fresh_features, rule).selectExpr("*", *signal_exprs),
            output_table.schema,
        )
        candidates = union_all(
            [
                entries.selectExpr("*", "true AS is_new"),
                batch.rewind.carried(last_signals_table.before),
            ]
        )
        throttled_df = materialize(
            _throttle_sparse_signals(candidates)
            if batch.is_steady
            else throttle(materialize(candidates))
        )
        run_concurrently(
            bus.spark,
            lambda: batch.rewind.publish(throttled_df.filter("is_new"), output_table),
            lambda: last_signals_table.write(
                first_per_key(throttled_df, INSTRUMENT_KEY, ["~msg_id"]), batch.batch_id
            ),
        )

    return windows.start(publish_batch)


def _throttle_sparse_signals(
    signals: DataFrame, cooldown_ms: int = SIGNAL_PAUSE_MS
) -> DataFrame:
    """Apply the same logic as ``throttle`` in a single shuffle. Use when there are few signals per instrument."""
    sorted_rows_expr = f"sort_array(collect_list(struct(msg_id, struct({', '.join(signals.columns)}) AS row))).row"
    grouped_df = signals.groupBy(*INSTRUMENT_KEY).agg(
        F.expr(f"{sorted_rows_expr} AS rows")
    )
    in_cooldown_expr = f"row.signal_ts < element_at(kept, -1).signal_ts + {cooldown_ms}"
    merge_expr = (
        f"(kept, row) -> IF({in_cooldown_expr}, kept, concat(kept, array(row)))"
    )
    return grouped_df.selectExpr(
        f"inline(aggregate(slice(rows, 2, size(rows)), slice(rows, 1, 1), {merge_expr}))"
    )


def throttle(signals: DataFrame, cooldown_ms: int = SIGNAL_PAUSE_MS) -> DataFrame:
    """In message order, keep each signal that is at least ``cooldown_ms`` after the last one kept for its instrument.

    Publish times are not necessarily monotonic in ``msg_id``. However, the first signal after a cooldown has a later
    timestamp than all preceding ones, so sampling on the running maximum timestamp selects the same signals.
    """
    sorted_df, timeline = range_partition_and_sort(
        signals.select(*INSTRUMENT_KEY, "msg_id", "signal_ts"),
        INSTRUMENT_KEY,
        ["msg_id"],
    )
    running_max_df = running(sorted_df, timeline, clock=highest("signal_ts"))
    sampled_df = min_gap_sample(
        running_max_df, Timeline(INSTRUMENT_KEY, "clock", "msg_id"), cooldown_ms
    )
    return signals.join(sampled_df.select("msg_id"), "msg_id", "left_semi")
