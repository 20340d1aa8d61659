"""Index of the first archive line for each trade and candle, so a day can be repaired without scanning other days."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.trades import with_trade_key
from tickloom.ingest.archives import official_mark_prices, official_trades
from tickloom.operators.relational import first_per_key
from tickloom.schemas import INSTRUMENT_KEY, INTEGER, SERIES_KEY, TEXT, to_ddl
from tickloom.session import run_concurrently
from tickloom.sources.batch_tables import MergedTable
from tickloom.sources.store import conform_to_schema
from tickloom.sources.zip_archives import stream_archive_dates, open_archives
from tickloom.streaming.runner import StreamRunConfig

# Unique key of each table's official records. The first column is the integer lookup key.
IDENTITY_COLUMNS = {
    "trades": ("trade_key", "trade_id", *SERIES_KEY),
    "mark_price": ("timestamp", *INSTRUMENT_KEY),
}


def _first_line_per_key(rows: DataFrame) -> DataFrame:
    return first_per_key(rows, rows.columns[:-2], ["line_id"])


class ArchiveIndex:
    """Index of a single archive location, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._tables = {}
        for table_name, (lookup_key, *other_keys) in IDENTITY_COLUMNS.items():
            column_types = {
                lookup_key: INTEGER,
                **dict.fromkeys([*other_keys, *SERIES_KEY], TEXT),
            }
            schema = f"{to_ddl(column_types)}, line_id BIGINT, archive_date DATE"
            self._tables[table_name] = MergedTable(
                spark, f"{root}/{table_name}", schema, lookup_key, _first_line_per_key
            )

    def catch_up(self, location: str) -> None:
        """Incrementally index the days with new files since the last call. The first call reads all archives."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            lines_df = open_archives(
                self._spark,
                location,
                dates=[date for (date,) in batch_df.distinct().collect()],
            )

            def write_index(table_name: str, rows: DataFrame) -> None:
                table = self._tables[table_name]
                table.write(
                    _first_line_per_key(conform_to_schema(rows, table.schema)),
                    batch_id,
                    searchable=True,
                )

            run_concurrently(
                self._spark,
                lambda: write_index(
                    "trades", with_trade_key(official_trades(lines_df))
                ),
                lambda: write_index("mark_price", official_mark_prices(lines_df)),
            )

        StreamRunConfig(f"{self._root}/_progress").start(
            stream_archive_dates(self._spark, location), process_batch
        ).awaitTermination()

    def first_recorded(
        self, table_name: str, rows: DataFrame, is_target_day: Column
    ) -> DataFrame:
        """Drop records that also appear on another day with a lower ``line_id``.

        ``rows`` must be materialized and contain one day's official records.
        """
        join_keys = list(IDENTITY_COLUMNS[table_name])
        other_days_df = self._tables[table_name].search(rows).filter(~is_target_day)
        other_days_df = other_days_df.groupBy(*join_keys).agg(
            F.expr("min(line_id) AS rival_line")
        )
        return (
            rows.join(other_days_df, join_keys, "left")
            .filter("(rival_line < line_id) IS NOT TRUE")
            .select(*rows.columns)
        )
