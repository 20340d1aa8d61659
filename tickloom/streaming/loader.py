"""Streaming loader that writes each bus message exactly once to its typed table or to quarantine."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.ingest.messages import decode_messages
from tickloom.operators.relational import union_all
from tickloom.schemas import INSTRUMENT_KEY, RECORD_FIELDS
from tickloom.session import run_concurrently, materialize_with_counts
from tickloom.sources.ingested import IngestedStore
from tickloom.streaming.runner import StreamRunConfig
from tickloom.streaming.seen_ids import SeenIds

_OUTCOME_KEY = ("target_table", "exchange_id", "status")

# SQL expression for the most representative value of each feed's records.
_MAIN_VALUE_EXPRS = {
    "orderbook": "get(bid_prices, 0)",
    "trades": "price",
    "mark_price": "mark_price",
    "open_interest": "open_interest_amount",
    "funding_rate": "funding_rate",
    "liquidations": "price",
}


def load_store(
    messages: DataFrame, store: IngestedStore, run_config: StreamRunConfig
) -> StreamingQuery:
    """Validate and store ``messages``, no matter how late they arrive.

    Redeliveries of any age are deduplicated against the ranges of seen ids. Duplicates within a batch are dropped
    map-side, so a heavily repeated id does not skew the shuffle.
    """
    seen_ids = SeenIds(messages.sparkSession, f"{run_config.progress}/seen_ids")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table_filters = {
            name: f"status = 'ok' AND target_table = '{name}'" for name in RECORD_FIELDS
        }
        new_messages = seen_ids.unseen(batch, batch_id).dropDuplicates(["msg_id"])
        decoded, counts = materialize_with_counts(
            decode_messages(new_messages), rejected="status <> 'ok'", **table_filters
        )
        writes = [
            (store.records(name), decoded.filter(table_filters[name]))
            for name in RECORD_FIELDS
            if counts[name]
        ]
        writes += (
            [(store.quarantine, decoded.filter("status <> 'ok'"))]
            if counts["rejected"]
            else []
        )
        writes += [
            (
                store.report,
                decoded.groupBy(*_OUTCOME_KEY).agg(F.expr("count(*) AS row_count")),
            ),
            (seen_ids, decoded),
        ]
        run_concurrently(
            batch.sparkSession,
            *(partial(table.write, df, batch_id) for table, df in writes),
        )

    return run_config.start(messages, write_batch)


def stored_records(store: IngestedStore) -> DataFrame:
    """Return one row per stored record across all tables, with its target table, timestamps and ``main_value``."""
    return union_all(
        store.records(name)
        .read()
        .selectExpr(
            "msg_id",
            f"'{name}' AS target_table",
            *INSTRUMENT_KEY,
            "timestamp",
            "local_timestamp",
            f"{_MAIN_VALUE_EXPRS[name.rsplit('_', 1)[0]]} AS main_value",
        )
        for name in RECORD_FIELDS
    )


def build_load_report(store: IngestedStore) -> DataFrame:
    """Count the messages stored or rejected so far, by table, exchange and status."""
    return (
        store.report.read()
        .groupBy(*_OUTCOME_KEY)
        .agg(F.expr("sum(row_count) AS row_count"))
    )
