"""Builders for small test tables. All data is synthetic."""

import datetime as dt
import json
import os
import random
import uuid
from collections import defaultdict
from collections.abc import Iterable
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.schemas import TABLE_SCHEMAS

DAY = dt.date(2025, 3, 4)
MIDNIGHT_MS = 1_741_046_400_000
BTC = {"exchange_id": "basalt", "symbol": "BTC/USDT", "mkt_type": "swap"}


def make_arrow_table(schema: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a DDL string or a table name; missing fields default to null."""
    return pa.Table.from_pylist(
        list(rows),
        to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))),
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def add_parquet_file(
    root: Path, table_name: str, rows: Iterable[dict], modified: int | None = None
) -> None:
    """Append a Parquet file to a table, as a collector would. Streams order files by mtime, set via ``modified``."""
    table_dir = root / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), file_path)
    if modified is not None:
        os.utime(file_path, (modified, modified))


def collect_dicts(df: DataFrame, *sort_keys: str) -> list[dict]:
    rows = df.toArrow().to_pylist()
    return sorted(rows, key=itemgetter(*sort_keys)) if sort_keys else rows


def feed_row(seq: int, timestamp: int, **values) -> dict:
    return {
        "seq": seq,
        **BTC,
        "timestamp": timestamp,
        "local_timestamp": timestamp,
        **values,
    }


def book(
    seq: int,
    timestamp: int,
    bid=100.0,
    bid_volume=1.0,
    ask=101.0,
    ask_volume=1.0,
    **others,
) -> dict:
    levels = {
        "bid_prices": [bid],
        "bid_volumes": [bid_volume],
        "ask_prices": [ask],
        "ask_volumes": [ask_volume],
    }
    return feed_row(seq, timestamp, **{**levels, "nonce": 0, **others})


def trade(
    seq: int, timestamp: int, side="buy", price=100.0, amount=1.0, **others
) -> dict:
    return feed_row(
        seq,
        timestamp,
        **{
            "trade_id": str(seq),
            "side": side,
            "price": price,
            "amount": amount,
            **others,
        },
    )


def make_message(
    msg_id: int, feed: str, record: dict, published_ms: int = MIDNIGHT_MS
) -> dict:
    """Wrap a record from ``book``, ``trade`` or ``feed_row`` in a bus message."""
    if feed == "orderbook" and record["mkt_type"] == "spot":
        top_of_book_fields = ("bid_price", "bid_volume", "ask_price", "ask_volume")
        record = {**dict.fromkeys(top_of_book_fields, 1.0), **record}
    return {
        "msg_id": msg_id,
        "stream_key": f"md:basalt:{record['mkt_type']}:ANY-PAIR:{feed}",
        "published_at": dt.datetime.fromtimestamp(0, dt.UTC)
        + dt.timedelta(milliseconds=published_ms),
        "data": json.dumps(record),
    }


def make_archive_lines(
    lines: Iterable[str], first_id: int = 1, **overrides
) -> list[dict]:
    metadata = {
        **BTC,
        "kind": "trades",
        "archive_date": DAY,
        "file_name": f"file-{first_id}.csv",
        **overrides,
    }
    return [
        {"line_id": first_id + n, "line_no": n + 1, "line": line, **metadata}
        for n, line in enumerate(lines)
    ]


def path(spark, **columns: list):
    """Build one instrument's numbered rows, one second apart unless ``timestamp`` is given. Values are doubles."""
    rows = [
        {
            **BTC,
            "seq": n,
            "row_no": n,
            "timestamp": n * 1_000,
            **dict(zip(columns, values)),
        }
        for n, values in enumerate(zip(*columns.values(), strict=True))
    ]
    value_ddl = "".join(f", {name} DOUBLE" for name in columns if name != "timestamp")
    return make_df(
        spark,
        "seq BIGINT, exchange_id STRING, symbol STRING, timestamp BIGINT, row_no BIGINT"
        + value_ddl,
        rows,
    )


def make_trade_close_line(ts: int, **fields) -> str:
    record = {
        "ts": ts,
        "symbol": "BTC/USDT",
        "exit_price": 1,
        "pnl_usd": 1,
        "pnl_bps": 1,
        **fields,
    }
    return f"{DAY} 12:00:00 | INFO | bot | desk | [TRADE_CLOSE] {json.dumps(record, ensure_ascii=False)}"


def make_snapshot(
    snapshot_id: int,
    updated_at: int,
    equity: float | None,
    wallet: float = 100_000.0,
    **others,
) -> dict:
    balance = {"wallet_balance": wallet, "margin_balance": equity}
    return {
        "snapshot_id": snapshot_id,
        "account_id": 1,
        "updated_at": updated_at,
        "balance": balance,
        **others,
    }


TICKS_SCHEMA = "key INT, timestamp BIGINT, seq BIGINT, value DOUBLE"


def random_ticks(seed: int, nulls: float = 0.0) -> list[dict]:
    """Generate shuffled ticks with skewed keys, tied and negative timestamps, long gaps and runs of equal values."""
    rng = random.Random(seed)
    rows = []
    for key, length in enumerate([400, 90, 30, 9, 2, 1]):
        timestamp, value = rng.randint(-300, 50), 100.0
        for _ in range(length):
            timestamp += rng.choices(
                [0, 1, 2, 5, 10, 170], weights=[20, 30, 20, 15, 10, 2]
            )[0]
            value += rng.choice([0, 0, 0, -1, 1, -0.25, 0.25])
            rows.append(
                {
                    "key": key,
                    "timestamp": timestamp,
                    "value": None if rng.random() < nulls else value,
                }
            )
    rng.shuffle(rows)
    return [{**row, "seq": seq} for seq, row in enumerate(rows)]


def group_by_series(rows: Iterable[dict]) -> dict[int, list[dict]]:
    """Group rows by key, ordered by timestamp and sequence number."""
    series = defaultdict(list)
    for row in sorted(rows, key=itemgetter("timestamp", "seq")):
        series[row["key"]].append(row)
    return series
