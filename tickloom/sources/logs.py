"""Readers for raw bot log lines, from a table or plain log files."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.timeline import POSITION_COLUMN, range_partition_and_sort
from tickloom.sources.scope import AccountIds, filter_by_accounts
from tickloom.sources.store import Store


def read_log_files(
    spark: SparkSession, root: str, account_ids: AccountIds = None
) -> DataFrame:
    """Read text files partitioned as ``account_id=<id>/exchange_id=<id>`` into the ``journal_lines`` schema.

    Each account's files are ordered by file name. Lines that cannot contain a record are filtered out.
    """
    raw_df = spark.read.schema(
        "line STRING, account_id BIGINT, exchange_id STRING"
    ).text(root)
    lines = (
        filter_by_accounts(raw_df, account_ids)
        .filter("contains(line, '{')")
        .selectExpr(
            "*",
            "_metadata.file_name",
            "_metadata.file_block_start",
            "monotonically_increasing_id() AS row_id",
        )
    )
    sorted_df, _ = range_partition_and_sort(
        lines,
        ["account_id"],
        ["file_name", "exchange_id", "file_block_start", "row_id"],
    )
    return sorted_df.selectExpr(
        f"{POSITION_COLUMN} AS line_id", "account_id", "exchange_id", "line"
    )


def open_logs(
    spark: SparkSession, location: str, account_ids: AccountIds = None
) -> DataFrame:
    """Read the ``journal_lines`` table at ``location`` if it exists, otherwise the log files under that path."""
    store = Store(spark, location)
    if store.has("journal_lines"):
        return filter_by_accounts(store.table("journal_lines"), account_ids)
    return read_log_files(spark, location, account_ids)
