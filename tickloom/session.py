"""Spark session setup and helpers for persisting intermediate results to a shared directory."""

import atexit
import shutil
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickloom.sources.files import ManagedDirectories

T = TypeVar("T")

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Performance tuning only: results do not depend on these settings, so any other session also works.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Size estimates from compressed files are far too low, so auto-broadcast only on AQE runtime statistics.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16m",
    "spark.sql.parquet.compression.codec": "zstd",
    # Order book levels compress about 50x, so even a file of a few megabytes is worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # The JVM does not JIT-compile methods above this size, and wide jobs overflow the default codegen cache.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_folder_lock = threading.Lock()
_intermediate_dirs: ContextVar[ManagedDirectories | None] = ContextVar(
    "stored steps", default=None
)


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or start one with ``SESSION_DEFAULTS`` overridden by ``settings``."""
    builder = SparkSession.builder.appName("tickloom").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def defaulting_to(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder for the life of the process.
    """
    sc = spark.sparkContext
    with _folder_lock:
        configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
        current_dir = sc.getCheckpointDir()
        if configured_dir and (
            current_dir is None
            or urlparse(configured_dir).path.rstrip("/") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR} to a folder that all executors share"
                )
            temp_dir = tempfile.mkdtemp(prefix="tickloom-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique job output path under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/job-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, for results that are reused or must survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute the SQL ``aggregates`` in the same pass. Any may be None for empty input."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items())
    )
    return materialize(observed_df), dict.fromkeys(aggregates) | observation.get


def materialize_with_counts(
    rows: DataFrame, /, **conditions: str
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``rows`` and count the matches for each of the named SQL ``conditions`` in the same pass."""
    rows, counts = materialize_with_metrics(
        rows, **{name: f"count_if({expr})" for name, expr in conditions.items()}
    )
    return rows, {name: count or 0 for name, count in counts.items()}


def sum_over_rows(rows: DataFrame, expr: int | str = 1) -> int:
    """Sum a constant or SQL expression over all ``rows``. Returns the row count by default.

    Uses an observation because an aggregation needs a shuffle and a second job, whose threads and buffers stay on
    the driver for a minute.
    """
    observation = Observation()
    observed_df = rows.selectExpr(f"bigint({expr}) AS amount").observe(
        observation, F.sum("amount").alias("total")
    )
    observed_df.write.format("noop").mode("overwrite").save()
    return observation.get.get("total") or 0


def store(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Like ``materialize``, but as Parquet, which is smaller and supports footer-based counts and column pruning.

    Upstream shuffle files are no longer needed after the write, so Spark is configured to clean them up
    immediately. ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = (_intermediate_dirs.get() or ManagedDirectories()).new_name(
        get_shared_dir(spark)
    )
    with defaulting_to(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.options(**options or {}).parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def store_result(build: Callable[[], DataFrame]) -> DataFrame:
    """Persist the result of ``build`` with ``store``, then delete the intermediate tables that ``build`` stored."""
    temp_dirs = ManagedDirectories()
    token = _intermediate_dirs.set(temp_dirs)
    try:
        df = build()
    finally:
        _intermediate_dirs.reset(token)
    result = store(df)
    temp_dirs.remove(result.sparkSession, lambda _: True)
    return result


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_parsing(
    rows: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan across all cores before expensive parsing, unless it already has enough partitions.

    For a stream, pass a batch scan of the same files as ``like`` to supply the partition count.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores)
        if (rows if like is None else like).rdd.getNumPartitions() < cores // 2
        else rows
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def materialize_concurrently(
    spark: SparkSession, *builders: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Build and materialize independent DataFrames concurrently."""
    return run_concurrently(
        spark, *(lambda build=build: materialize(build()) for build in builders)
    )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
