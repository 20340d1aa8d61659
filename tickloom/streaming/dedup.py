"""Deduplicate trades on the message bus, where messages can be redelivered and trades republished.

Duplicates are detected in two stages. The state holds a high-water mark per series: its highest trade ID. Venues assign
increasing IDs, so this alone identifies nearly every trade as new. The rest are looked up in the stored IDs of all
emitted trades, where sort order and Bloom filters prune almost every file. Duplicates are therefore detected no matter
how late they arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.trades import with_trade_key
from tickloom.ingest.messages import valid_records
from tickloom.operators.relational import first_per_key, lookup_join
from tickloom.schemas import SERIES_KEY
from tickloom.session import run_concurrently, materialize
from tickloom.sources.batch_tables import AppendTable, MergedTable, SnapshotTable
from tickloom.streaming.runner import StreamRunConfig

_TRADE_KEY = ("trade_id", *SERIES_KEY)
_SERIES_SCHEMA = "exchange_id STRING, symbol STRING, mkt_type STRING"


class DeduplicatedTrades:
    """Append-only output of ``dedup_trades``: first occurrences, plus corrections when a lower ``msg_id`` arrives."""

    def __init__(self, spark: SparkSession, root: str):
        schema = f"""msg_id BIGINT, {_SERIES_SCHEMA}, trade_id STRING,
            timestamp BIGINT, side STRING, price DOUBLE, amount DOUBLE"""
        self._firsts = AppendTable(spark, f"{root}/first_copies", schema)
        self._corrections = AppendTable(spark, f"{root}/corrections", schema)

    def write(self, copies: DataFrame, batch_id: int) -> None:
        """Write one batch. ``copies`` must be materialized, with ``corrects`` set on rows superseding earlier ones."""
        self._firsts.write(copies.filter("NOT corrects"), batch_id)
        if not copies.filter("corrects").isEmpty():
            self._corrections.write(copies.filter("corrects"), batch_id)

    def read(self) -> DataFrame:
        """Return one row per trade, with corrections applied."""
        if self._corrections.last_batch() < 0:
            return self._firsts.read()
        corrections = materialize(
            first_per_key(self._corrections.read(), _TRADE_KEY, ["msg_id"])
        )
        return corrections.unionByName(
            lookup_join(
                self._firsts.read(),
                corrections,
                _TRADE_KEY,
                "left_anti",
                materialized=True,
            )
        )


def _get_min_msg_ids(copies: DataFrame) -> DataFrame:
    return copies.groupBy("trade_key", *_TRADE_KEY).agg(F.expr("min(msg_id) AS msg_id"))


def dedup_trades(
    messages: DataFrame, output_path: str, run_config: StreamRunConfig
) -> StreamingQuery:
    """Write the record with the lowest ``msg_id`` for each trade; ``dropDuplicates`` would keep an arbitrary one."""
    spark = messages.sparkSession
    output_table = DeduplicatedTrades(spark, output_path)
    high_water_table = SnapshotTable(
        spark,
        f"{run_config.progress}/frontier",
        f"{_SERIES_SCHEMA}, highest_key BIGINT",
    )
    seen_ids_schema = (
        f"trade_key BIGINT, trade_id STRING, {_SERIES_SCHEMA}, msg_id BIGINT"
    )
    seen_ids_table = MergedTable(
        spark,
        f"{output_path}/trade_ids",
        seen_ids_schema,
        "trade_key",
        _get_min_msg_ids,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = materialize(
            with_trade_key(first_per_key(batch_df, _TRADE_KEY, ["msg_id"]))
        )
        high_water_marks, output_df = high_water_table.before(
            batch_id
        ), deduped_df.withColumn("corrects", F.lit(False))
        if batch_id:
            possible_duplicates = lookup_join(
                deduped_df, high_water_marks, SERIES_KEY, materialized=True
            ).filter("trade_key <= highest_key")
            seen_ids = _get_min_msg_ids(
                seen_ids_table.search(possible_duplicates, batch_id)
            ).withColumnRenamed("msg_id", "known_id")
            upserts = deduped_df.join(
                seen_ids, ["trade_key", *_TRADE_KEY], "left"
            ).filter("(msg_id >= known_id) IS NOT TRUE")
            output_df = materialize(
                upserts.withColumn("corrects", F.isnotnull("known_id"))
            )
        keys_by_series = high_water_marks.unionByName(
            deduped_df.selectExpr(*SERIES_KEY, "trade_key AS highest_key")
        ).groupBy(*SERIES_KEY)
        run_concurrently(
            spark,
            lambda: output_table.write(output_df, batch_id),
            lambda: seen_ids_table.write(output_df, batch_id),
            lambda: high_water_table.write(
                keys_by_series.agg(F.expr("max(highest_key) AS highest_key")), batch_id
            ),
        )
        high_water_table.free(lambda version: version < batch_id - 1)

    trades = valid_records(messages, ["trades_spot", "trades_swap"])
    return run_config.start(
        trades.select("msg_id", *_TRADE_KEY, "timestamp", "side", "price", "amount"),
        write_batch,
    )
