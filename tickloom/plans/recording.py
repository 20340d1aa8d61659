"""Jobs that span the recording pipeline: collector, message bus, store and lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.time import utc_day
from tickloom.ingest.consolidate import consolidate, lake_inventory
from tickloom.operators.relational import union_all
from tickloom.plans.streaming import BATCH_FILES
from tickloom.schemas import FEEDS, SERIES_KEY
from tickloom.session import materialize, resolve_output_dir
from tickloom.sources.batch_tables import SnapshotTable
from tickloom.sources.day_store import DailyFeedStore
from tickloom.sources.ingested import IngestedStore
from tickloom.sources.lake import Lake
from tickloom.sources.store import Store
from tickloom.streaming.collector import Collector
from tickloom.streaming.loader import load_store
from tickloom.streaming.runner import StreamRunConfig

_STAGE_REPORT_SCHEMA = (
    "stage STRING, rows_read BIGINT, rows_written BIGINT, rows_rejected BIGINT"
)


def _load(bus: Store, store: IngestedStore, progress: str, batch_files: int) -> None:
    if bus.has("stream_messages"):
        load_store(
            bus.stream("stream_messages", batch_files), store, StreamRunConfig(progress)
        ).awaitTermination()


def _compute_stage_totals(
    collector: Collector, store: IngestedStore, days: DataFrame
) -> DataFrame:
    """Count the rows read, written and rejected by each stage across all runs."""
    accepted_count_expr = "IF(status = 'ok', row_count, 0)"
    stages = {
        "collector": (collector.totals.read(), "payloads", "messages", "rejected"),
        "loader": (
            store.report.read(),
            "row_count",
            accepted_count_expr,
            f"row_count - {accepted_count_expr}",
        ),
        "lake": (days, "stored_rows", "row_count", "stored_rows - row_count"),
    }
    column_names = [column.split()[0] for column in _STAGE_REPORT_SCHEMA.split(",")]
    return union_all(
        df.selectExpr(
            f"'{stage}'", *(f"coalesce(sum({expr}), 0)" for expr in count_exprs)
        ).toDF(*column_names)
        for stage, (df, *count_exprs) in stages.items()
    )


def capture_to_lake(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bus: str | None = None,
    store: str | None = None,
    lake: str | None = None,
    progress: str | None = None,
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """Ingest raw payloads end to end into the lake, and return store and lake statistics per series and day.

    Each stage reads the previous stage's output and resumes independently, so rerunning completes an interrupted run.
    Later runs overwrite daily lake partitions that gained rows. Each location defaults to a subdirectory of the same
    name under ``output``, where ``report`` also records the rows read, written and rejected by each stage.
    """
    output = resolve_output_dir(spark, output)
    progress = progress or f"{output}/_progress"
    collector = Collector(spark, bus or f"{output}/bus")
    ingested_store = IngestedStore(spark, store or f"{output}/store")
    target_lake = Lake(spark, lake or f"{output}/lake")

    payloads = Store(spark, data_dir).stream("venue_payloads", batch_files)
    collector.start(
        payloads, StreamRunConfig(f"{progress}/collector")
    ).awaitTermination()
    _load(
        Store(spark, collector.output),
        ingested_store,
        f"{progress}/loader",
        batch_files,
    )
    consolidate(ingested_store, target_lake, refresh=True)

    partition_key = ["feed", *SERIES_KEY, "lake_date"]
    records = union_all(
        ingested_store.table(feed).selectExpr(
            f"'{feed}' AS feed", *SERIES_KEY, "timestamp"
        )
        for feed in FEEDS
    )
    store_counts = (
        records.withColumn("lake_date", utc_day("timestamp"))
        .groupBy(*partition_key)
        .agg(F.expr("count(*) AS stored_rows"))
    )
    daily_stats = materialize(
        store_counts.join(lake_inventory(target_lake), partition_key, "left").fillna(
            0, ["row_count"]
        )
    )
    report = SnapshotTable(spark, f"{output}/report", _STAGE_REPORT_SCHEMA)
    report.write(
        _compute_stage_totals(collector, ingested_store, daily_stats),
        report.last_batch() + 1,
    )
    return daily_stats


def compact_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    loaded: str | None = None,
    batch_files: int = BATCH_FILES,
) -> DataFrame:
    """Compact the loader's micro-batches into daily raw feeds at ``output``, and return daily row counts and bounds.

    The store starts as a copy of the feeds in ``data_dir``. ``loaded`` is the output of a separate ``stream_ingest``
    job; if omitted, the bus in ``data_dir`` is loaded first. The summary is saved with the store, where repairs keep it
    up to date and every job uses it for partition pruning.
    """
    raw_store = Store(spark, data_dir)
    store = DailyFeedStore(spark, resolve_output_dir(spark, output))
    ingested_store = IngestedStore(spark, loaded or f"{store.root}/loaded")
    if loaded is None:
        _load(
            raw_store, ingested_store, f"{ingested_store.root}/_progress", batch_files
        )
    store.fold(ingested_store, raw_store)
    bound_columns = (
        "first_timestamp",
        "last_timestamp",
        "min_trade_id",
        "max_trade_id",
    )
    return store.summary().select(
        "feed", *SERIES_KEY, "store_date", "row_count", "ingested_rows", *bound_columns
    )
