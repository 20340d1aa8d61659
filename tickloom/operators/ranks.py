"""Per-key ranks and cumulative distributions for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.relational import lookup_join, tasks_for, union_all
from tickloom.operators.running import running, total
from tickloom.operators.timeline import range_partition_and_sort
from tickloom.session import materialize

MAX_JOIN_TIES = 100_000

_SKETCH_BITS = 8
_SKETCH_POINTS = 2**_SKETCH_BITS - 1
_SKETCH_ACCURACY = 2_000


def with_mean_ranks(
    rows: DataFrame,
    keys: Sequence[str],
    rank_cols: Mapping[str, str],
    *,
    max_join_ties: int = MAX_JOIN_TIES,
) -> DataFrame:
    """Replace columns with their ascending rank within each key, divided by the key's row count.

    ``rank_cols`` maps input columns to output names. Ties get their average rank. Nulls are not ranked but count
    towards the denominator. The remaining columns must uniquely identify a row. ``rows`` is read three times.

    Rows are split into range partitions of bounded size (``_slab``) and are only shuffled in wide form. Only distinct
    values are sorted globally, and each rank is sent back once to every partition that contains its value.
    """
    id_cols = [name for name in rows.columns if name not in rank_cols]
    rank_keys = [*keys, "_column"]
    num_tasks = tasks_for(rows.sparkSession, rows.count() * len(rank_cols))
    values_sql = f"array({', '.join(rank_cols)})"
    range_partitioned = rows.repartitionByRange(
        num_tasks, *dict.fromkeys([*keys, *id_cols])
    )
    with_partition_id = materialize(
        range_partitioned.withColumn("_slab", F.spark_partition_id())
    )

    value_counts = (
        with_partition_id.selectExpr(
            *keys, "_slab", f"posexplode({values_sql}) AS (_column, _value)"
        )
        .groupBy("_value", *rank_keys)
        .agg(F.expr("count(*) AS _ties"), F.expr("collect_set(_slab) AS _slabs"))
    )
    sorted_values, timeline = range_partition_and_sort(
        value_counts, rank_keys, [F.asc_nulls_last("_value")]
    )
    group_sizes = sorted_values.groupBy(*rank_keys).agg(F.expr("sum(_ties) AS _rows"))
    ranked = materialize(
        lookup_join(
            running(sorted_values, timeline, _reached=total("_ties")),
            group_sizes,
            rank_keys,
        )
        .filter("_value IS NOT NULL")
        .selectExpr(
            *rank_keys,
            "_value",
            "_ties",
            "_slabs",
            "(_reached - (_ties - 1) / 2) / _rows AS _rank",
        )
    )

    # Join high-frequency values separately: there are few of them, and they appear in most of their key's partitions.
    frequent = ranked.filter(f"_ties > {max_join_ties}").selectExpr(
        *rank_keys, "_value", "_rank AS _frequent_rank"
    )
    rare = ranked.filter(f"_ties <= {max_join_ties}").selectExpr(
        *rank_keys, "_value", "_rank", "explode(_slabs) AS _slab"
    )
    unpivoted = (
        union_all([with_partition_id, rare])
        .repartitionById(num_tasks, "_slab")
        .selectExpr(
            "*",
            f"posexplode(IF(_rank IS NULL, {values_sql}, array(_value))) AS (_place, _cell)",
        )
        .selectExpr(
            "_slab",
            *id_cols,
            "coalesce(_column, _place) AS _column",
            "_cell AS _value",
            "_rank AS _sent",
        )
        .withColumn(
            "_rank",
            F.max("_sent").over(Window.partitionBy("_value", *rank_keys, "_slab")),
        )
        .filter("_sent IS NULL")
    )
    return (
        lookup_join(unpivoted, frequent, [*rank_keys, "_value"], "left")
        .groupBy(*id_cols, "_slab")
        .agg(
            *(
                F.expr(
                    f"max(IF(_column = {index}, coalesce(_frequent_rank, _rank), NULL)) AS {name}"
                )
                for index, name in enumerate(rank_cols.values())
            )
        )
        .drop("_slab")
    )


def _count_sketch_points_sql(column: str, comparison: str) -> str:
    """Build a SQL binary search that counts the sketch points satisfying ``point <comparison> column``."""
    steps = ", ".join(str(2**bit) for bit in reversed(range(_SKETCH_BITS)))
    predicate = f"get(_points_{column}, found | (step - 1)) {comparison} {column}"
    return f"aggregate(array({steps}), 0, (found, step) -> IF({predicate}, found | step, found))"


def with_approx_mean_ranks(
    rows: DataFrame, keys: Sequence[str], rank_cols: Mapping[str, str]
) -> DataFrame:
    """Approximate ``with_mean_ranks`` to within 0.003 without shuffling the rows.

    A mergeable sketch provides evenly spaced quantiles per key. Binary search finds the fractions of quantiles that
    are ``<`` and ``<=`` each value. These estimate its minimum and maximum rank, so ties do not reduce accuracy.
    """
    id_cols = [name for name in rows.columns if name not in rank_cols]
    midpoints = ", ".join(
        f"{(point + 0.5) / _SKETCH_POINTS}D" for point in range(_SKETCH_POINTS)
    )
    sketches = rows.groupBy(*keys).agg(
        F.expr("count(*) AS _rows"),
        *(F.expr(f"count({name}) AS _count_{name}") for name in rank_cols),
        *(
            F.expr(
                f"percentile_approx({n}, array({midpoints}), {_SKETCH_ACCURACY}) AS _points_{n}"
            )
            for n in rank_cols
        ),
    )
    joined = lookup_join(
        rows, sketches, keys, row_bytes=8 * 2**_SKETCH_BITS * len(rank_cols)
    )

    counts_below = {
        f"_below_{name}": F.expr(_count_sketch_points_sql(name, "<"))
        for name in rank_cols
    }
    rank_exprs = []
    for name, rank_col in rank_cols.items():
        upper_bound = f"IF(get(_points_{name}, _below_{name}) = {name}, {_count_sketch_points_sql(name, '<=')}, _below_{name})"
        mean_rank = f"(_below_{name} + {upper_bound}) / {2 * _SKETCH_POINTS} * _count_{name} + 0.5D"
        rank_exprs.append(
            f"IF({name} IS NULL, NULL, least({mean_rank}, _rows) / _rows) AS {rank_col}"
        )
    return joined.withColumns(counts_below).selectExpr(*id_cols, *rank_exprs)
