"""Streaming equity floor monitor. Results match the batch monitor no matter how late a snapshot arrives.

A late snapshot can become the first of its day and move that day's floor in either direction. For any floor, the first
snapshot at or below it is lower than all earlier ones. Each account-day therefore needs only its running lows, which
include the day's first snapshot, and its last snapshot. These are stored in a table sorted by day instead of in
streaming state, so a batch reads only the days and accounts it affects, and past days add no overhead until then.
"""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.relational import first_per_key, lookup_join, union_all
from tickloom.session import run_concurrently, materialize, register_pickle_by_value
from tickloom.sources.batch_tables import MergedTable
from tickloom.streaming.runner import StreamRunConfig
from tickloom.trading.risk import HARD_FLOORS, FloorRule

register_pickle_by_value(__name__)

_ACCOUNT_DAY_KEY = ("account_id", "risk_date")
_READING_FIELDS = {
    "updated_at": "BIGINT",
    "snapshot_id": "BIGINT",
    "equity": "DOUBLE",
    "wallet": "DOUBLE",
    "valid": "BOOLEAN",
}
_READING_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _READING_FIELDS.items()
)
_DAY_KEY_EXPR = "shiftleft(bigint(coalesce(unix_date(risk_date), 0)), 32) + pmod(account_id, shiftleft(1L, 32)) AS day_key"


def account_table(spark: SparkSession, root: str) -> MergedTable:
    """Return the output table of ``watch_equity_floors``. ``days`` holds only the latest day and days with a breach."""
    day_type = f"STRUCT<risk_date DATE, last STRUCT<{_READING_SCHEMA}>, floor DOUBLE, breached_at BIGINT>"
    schema = f"""account_id BIGINT, snapshot_id BIGINT, updated_at BIGINT, equity_floor DOUBLE, status STRING,
        breached_at BIGINT, days ARRAY<{day_type}>, version BIGINT"""

    def get_latest_versions(accounts: DataFrame) -> DataFrame:
        return first_per_key(accounts, ["account_id"], ["-version"])

    return MergedTable(spark, root, schema, "account_id", get_latest_versions)


def _select_running_lows_and_last(readings: pd.DataFrame) -> pd.DataFrame:
    """Return the running lows and the last reading for each account-day.

    Safe to apply to a subset: any row dropped from it would also be dropped from the full dataset.
    """
    sorted_readings = readings.sort_values(
        ["updated_at", "snapshot_id"], ignore_index=True
    )
    group_ids = sorted_readings.groupby(list(_ACCOUNT_DAY_KEY), dropna=False).ngroup()
    equity = sorted_readings["equity"].where(sorted_readings["valid"], float("inf"))
    previous_min = (
        equity.groupby(group_ids)
        .cummin()
        .groupby(group_ids)
        .shift(fill_value=float("inf"))
    )
    return sorted_readings[(equity < previous_min) | ~group_ids.duplicated(keep="last")]


def _prune_partitions(readings: DataFrame) -> DataFrame:
    return readings.mapInPandas(
        lambda batches: map(_select_running_lows_and_last, batches), readings.schema
    )


def extract_pruned_readings(
    snapshots: DataFrame, rule: FloorRule = HARD_FLOORS
) -> DataFrame:
    """Extract the readings that can affect the result, pruning map-side to avoid shuffling a busy account's full day."""
    return _prune_partitions(
        rule.readings(snapshots).selectExpr(
            _DAY_KEY_EXPR, *_ACCOUNT_DAY_KEY, *_READING_FIELDS
        )
    )


def _evaluate_daily_floors(readings: DataFrame, rule: FloorRule) -> DataFrame:
    """Compute the ``last`` reading, ``floor`` and first breach time for each account-day."""
    opening_balance = F.expr(
        "min_by(wallet, struct(updated_at, snapshot_id)) FILTER (WHERE valid)"
    )
    floors = readings.groupBy("day_key", "account_id").agg(
        rule.floor(opening_balance).alias("floor")
    )
    by_day = lookup_join(readings, floors, ["day_key", "account_id"]).groupBy(
        *_ACCOUNT_DAY_KEY, "floor"
    )
    return by_day.agg(
        F.expr(f"max(struct({', '.join(_READING_FIELDS)})) AS last"),
        F.expr(
            "min(updated_at) FILTER (WHERE valid AND equity <= floor) AS breached_at"
        ),
    )


def _update_account_status(
    changed_days: DataFrame, existing_accounts: DataFrame, rule: FloorRule
) -> DataFrame:
    """Upsert ``changed_days`` into ``existing_accounts`` and return a status row for each existing or new account."""
    day_versions = union_all(
        [
            existing_accounts.selectExpr(
                "account_id", "inline(days)", "true AS is_old"
            ),
            changed_days,
        ]
    )
    accounts = (
        first_per_key(day_versions, _ACCOUNT_DAY_KEY, ["is_old IS TRUE"])
        .groupBy("account_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(risk_date, last, floor, breached_at))) AS days"
            )
        )
        .withColumn(
            "days",
            F.expr(
                "filter(days, (day, i) -> day.breached_at IS NOT NULL OR i = size(days) - 1)"
            ),
        )
        .selectExpr(
            "*",
            "element_at(days, -1) AS today",
            "array_min(days.breached_at) AS breached_at",
        )
    )
    floor_expr = "IF(today.last.valid, today.floor, NULL) AS equity_floor"
    breached_expr = "breached_at IS NOT NULL AS breached"
    return accounts.selectExpr(
        "*", "today.last.*", floor_expr, breached_expr
    ).withColumn("status", rule.status())


def watch_equity_floors(
    snapshots: DataFrame,
    output_path: str,
    run_config: StreamRunConfig,
    rule: FloorRule = HARD_FLOORS,
) -> StreamingQuery:
    """Maintain one row per account with the status of its latest snapshot and the time of its first floor breach."""
    spark = snapshots.sparkSession
    schema = f"day_key BIGINT, account_id BIGINT, risk_date DATE, {_READING_SCHEMA}"
    output_table = account_table(spark, output_path)

    def merge_lows(readings: DataFrame) -> DataFrame:
        return _prune_partitions(
            readings.orderBy("day_key", "updated_at", "snapshot_id")
        )

    lows_table = MergedTable(
        spark, f"{run_config.progress}/account_days", schema, "day_key", merge_lows
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_readings = materialize(batch_df)
        lookups = (
            lambda table=table: table.search(new_readings, batch_id)
            for table in (lows_table, output_table)
        )
        stored_readings, account_versions = run_concurrently(spark, *lookups)
        existing_accounts = first_per_key(
            account_versions, ["account_id"], ["-version"]
        )
        updated_accounts = _update_account_status(
            _evaluate_daily_floors(new_readings.unionByName(stored_readings), rule),
            existing_accounts,
            rule,
        )
        run_concurrently(
            spark,
            lambda: lows_table.write(new_readings, batch_id),
            lambda: output_table.write(
                updated_accounts.withColumn("version", F.lit(batch_id)), batch_id
            ),
        )

    return run_config.start(extract_pruned_readings(snapshots, rule), write_batch)
