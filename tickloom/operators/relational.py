"""Skew-tolerant unions, deduplication, top-k and lookup joins."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.session import (
    materialize_with_counts,
    materialize_with_metrics,
    get_shuffle_partitions,
    sum_over_rows,
)

MAX_BROADCAST_BYTES = 64 * 2**20
MAX_LITERALS = 10_000
NUM_SALTS = 32
TASK_ROWS = 500_000

_ID_BYTES = 32
_MIN_ROWS_PER_SALT = 100


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def drop_null_rows(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (all columns by default).

    ``dropna`` builds a single predicate, from which Catalyst infers a constraint for every subset of downstream
    aliases. On a wide table this hangs the optimizer, so each column gets its own null check.
    """
    return rows.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in columns or rows.columns)
    )


def tasks_for(spark: SparkSession, row_count: int) -> int:
    """Return the task count for at most ``TASK_ROWS`` rows per task: either 1 or a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return (
        1
        if row_count <= TASK_ROWS
        else cores * math.ceil(row_count / (cores * TASK_ROWS))
    )


def gathered(rows: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition by ``keys`` for downstream windows and aggregates, unless the rows fit in one task.

    Spark sizes tasks by compressed bytes and caps their number at a configured limit. Ticks use dozens of times more
    memory in sorts and hash tables, so the partition count is derived from the estimated ``row_count`` instead.
    """
    num_tasks = tasks_for(rows.sparkSession, row_count)
    return rows.repartition(num_tasks, *keys) if num_tasks > 1 else rows


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order`` and optionally adding each key's row count.

    Uses an aggregate rather than a window so that partial aggregation removes duplicates before the shuffle.
    """
    value_cols_sql = ", ".join(name for name in rows.columns if name not in keys)
    count_cols = [count_as] if count_as else []
    deduped = rows.groupBy(*keys).agg(
        F.expr(
            f"min_by(struct({value_cols_sql}), struct({', '.join(order)})) AS _first"
        ),
        *(F.expr(f"count(*) AS {name}") for name in count_cols),
    )
    return deduped.selectExpr(
        *(name if name in keys else f"_first.{name}" for name in rows.columns),
        *count_cols,
    )


def top_k(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows per key by ``order``, numbered from 1. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(f"{rank_col} <= {k}")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    row_bytes: int = 256,
    materialized: bool = False,
    table_rows: int | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup ``table`` with few rows per key (inner, left, semi or anti join).

    Unless ``table_rows`` is given, the table is counted, and materialized if ``materialized`` is false. It is
    broadcast if its estimated size, at ``row_bytes`` per row, is within the broadcast threshold. Otherwise ``rows`` is
    salted by partition ID and the table is replicated for every salt, which spreads a hot key across many tasks.
    """
    if table_rows is None:
        table, counts = (
            (table, {"rows": table.count()})
            if materialized
            else materialize_with_counts(table, rows="true")
        )
        table_rows = counts["rows"]
    if table_rows * row_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(table), list(keys), how)
    salted = rows.withColumn("_salt", F.spark_partition_id() % NUM_SALTS)
    replicated = table.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {NUM_SALTS - 1}))")
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], small_groups: bool, **aggregates: str
) -> DataFrame:
    """Add per-group SQL ``aggregates`` to each row.

    Uses a window if the groups are known to be small. Otherwise aggregates and joins back, which reads ``rows`` twice.
    """
    if small_groups:
        over_clause = f"OVER (PARTITION BY {', '.join(keys)})"
        return rows.selectExpr(
            "*",
            *(f"{expr} {over_clause} AS {name}" for name, expr in aggregates.items()),
        )
    aggregated = rows.groupBy(*keys).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items())
    )
    return lookup_join(rows, aggregated, keys)


def collect_if_small(rows: DataFrame) -> list[Row] | None:
    """Collect the rows if there are few enough to inline as filter literals; otherwise return None."""
    collected = rows.head(MAX_LITERALS + 1)
    return collected if len(collected) <= MAX_LITERALS else None


def build_in_predicate(value: str, integers: Iterable[int]) -> str:
    """Build a SQL ``value IN (...)`` predicate. One string is much faster to send to the JVM than many Columns."""
    literals = ", ".join(map(str, integers))
    return f"{value} IN ({literals})" if literals else "false"


def filter_with_pushdown(
    rows: DataFrame, filter_keys: DataFrame, key: str
) -> DataFrame:
    """Keep rows whose integer ``key`` appears in ``filter_keys``, using Parquet predicate pushdown.

    Small key sets are pushed down as an IN list, which can use Bloom filters, and larger sets as a min/max range.
    """
    keys = filter_keys.select(key).filter(f"{key} IS NOT NULL").distinct()
    if (collected_keys := collect_if_small(keys)) is not None:
        return rows.filter(
            build_in_predicate(key, (value for (value,) in collected_keys))
        )
    keys, key_stats = materialize_with_metrics(
        keys, size="count(*)", low=f"min({key})", high=f"max({key})"
    )
    in_range = rows.filter(f"{key} BETWEEN {key_stats['low']} AND {key_stats['high']}")
    can_broadcast = key_stats["size"] * _ID_BYTES <= MAX_BROADCAST_BYTES
    return in_range.join(
        keys.hint("broadcast" if can_broadcast else "merge"), key, "left_semi"
    ).select(*rows.columns)


def skew_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``table`` with one row per key, salting only the hot keys.

    A key is hot if it has more than half the rows of an average task. Its salt count is proportional to its row count,
    and only table rows for hot keys are replicated. There are at most two hot keys per task, which bounds the size of
    the broadcast key list. ``rows`` is read more than once, so it should be materialized.
    """
    rows_per_salt = max(
        sum_over_rows(rows) // (2 * get_shuffle_partitions(rows.sparkSession)),
        _MIN_ROWS_PER_SALT,
    )
    hashed_rows, hashed_table = (
        df.withColumn("_key_hash", F.xxhash64(*keys)) for df in (rows, table)
    )
    salt_counts = hashed_rows.groupBy("_key_hash").agg(
        F.ceil(F.count("*") / rows_per_salt).alias("_salts")
    )
    hot_keys = F.broadcast(salt_counts.filter("_salts > 1"))

    num_salts = F.coalesce("_salts", F.lit(1))
    salted = hashed_rows.join(hot_keys, "_key_hash", "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*rows.columns), num_salts)
    )
    replicated = hashed_table.join(hot_keys, "_key_hash", "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    left, right = (df.drop("_key_hash", "_salts") for df in (salted, replicated))
    return left.join(right.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def filter_by_ids(rows: DataFrame, filter_ids: DataFrame, key: str) -> DataFrame:
    """Keep rows whose unique integer ``key`` is in ``filter_ids``. Small ID sets are broadcast to avoid a shuffle."""
    ids, counts = materialize_with_counts(filter_ids.select(key), rows="true")
    can_broadcast = counts["rows"] * _ID_BYTES <= MAX_BROADCAST_BYTES
    return rows.join(
        ids.hint("broadcast" if can_broadcast else "merge"), key, "left_semi"
    )
