"""Incrementally maintain bars from a stream, correcting them when late data arrives.

The query is stateless. Each micro-batch is aggregated into partial bars with the same logic as the batch jobs, and the
table merges the partial aggregates of each bar. A row that is days late therefore costs no more than any other, and
historical bars add no overhead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.features.bars import FLOW_COLUMNS, trade_flow
from tickloom.features.quotes import extract_quotes
from tickloom.functions.time import SECOND_MS, bar_end
from tickloom.schemas import SERIES_KEY
from tickloom.sources.batch_tables import MergedTable
from tickloom.streaming.runner import StreamRunConfig

_BAR_KEY = (*SERIES_KEY, "bar_end")
_BAR_SCHEMA = "exchange_id STRING, symbol STRING, mkt_type STRING, bar_end BIGINT"


def _merge_trade_bars(bars: DataFrame) -> DataFrame:
    return bars.groupBy(*_BAR_KEY).agg(
        *(F.expr(f"sum({column}) AS {column}") for column in FLOW_COLUMNS)
    )


def _merge_price_bars(bars: DataFrame) -> DataFrame:
    return bars.groupBy(*_BAR_KEY).agg(
        F.expr("max_by(last_mid, last_quote) AS last_mid"),
        F.expr("sum(quote_count) AS quote_count"),
        F.expr("max(last_quote) AS last_quote"),
    )


def trade_bar_table(spark: SparkSession, root: str) -> MergedTable:
    """Return the output table of ``maintain_trade_bars``."""
    schema = f"{_BAR_SCHEMA}, signed_turnover DOUBLE, signed_amount DOUBLE, turnover DOUBLE, trade_count BIGINT"
    return MergedTable(spark, root, schema, "bar_end", _merge_trade_bars)


def price_bar_table(spark: SparkSession, root: str) -> MergedTable:
    """Return the output table of ``maintain_price_bars``. ``last_quote`` identifies the quote that set the price."""
    schema = f"{_BAR_SCHEMA}, last_mid DOUBLE, quote_count BIGINT, last_quote STRUCT<timestamp BIGINT, seq BIGINT>"
    return MergedTable(spark, root, schema, "bar_end", _merge_price_bars)


def maintain_trade_bars(
    trades: DataFrame, output_path: str, run_config: StreamRunConfig, width_s: int = 10
) -> StreamingQuery:
    """Maintain a merge-on-read table with one up-to-date row per trade flow bar."""
    table = trade_bar_table(trades.sparkSession, output_path)
    return run_config.start(
        trades,
        lambda batch_df, batch_id: table.write(trade_flow(batch_df, width_s), batch_id),
    )


def maintain_price_bars(
    books: DataFrame, output_path: str, run_config: StreamRunConfig, width_s: int = 1
) -> StreamingQuery:
    """Maintain a merge-on-read table with one up-to-date row per last-price bar."""
    table = price_bar_table(books.sparkSession, output_path)
    quotes = extract_quotes(books, "mid_price").withColumn(
        "bar_end", bar_end("timestamp", width_s * SECOND_MS)
    )
    bars = quotes.selectExpr(
        *_BAR_KEY,
        "mid_price AS last_mid",
        "1L AS quote_count",
        "(timestamp, seq) AS last_quote",
    )
    return run_config.start(
        bars,
        lambda batch_df, batch_id: table.write(_merge_price_bars(batch_df), batch_id),
    )
