"""As-of join: match each row with the latest record of each feed at or before its timestamp."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tickloom.operators.packs import LEFT_SLOT, MAX_VALUES, match, pack_batches
from tickloom.operators.relational import gathered, tasks_for, union_all
from tickloom.operators.timeline import CHUNK_COLUMN, ROW_NO_COLUMN, Timeline
from tickloom.session import materialize_with_metrics

# A task holds its packed chunks in memory, so larger chunks fall back to Spark's sort, which can spill to disk.
MAX_PACKED_CHUNK_ROWS = 1_000_000

_PACK_SCHEMA = (
    "_size BIGINT, _last STRUCT<time: BIGINT, tie: BIGINT, words: BINARY>, _pack BINARY"
)


@dataclass(frozen=True)
class Feed:
    """The right side of an as-of join, whose ``columns`` are added to the output as ``name``.

    A list of columns produces a struct from a single row, whose nulls are never forward-filled from older rows. A
    single column name produces that column's last non-null value, which is cheaper.

    A match older than ``tolerance_ms`` becomes null; this requires the list form. With ``split_by``, the table holds
    several independent feeds, such as bars of different intervals, and each of ``variants`` produces its own column
    ``{name}_{variant}``.
    """

    name: str
    rows: DataFrame
    columns: str | Sequence[str]
    time: str = "timestamp"
    tie: str | None = "seq"
    tolerance_ms: int | None = None
    split_by: str | None = None
    variants: Sequence[int | str] = ()

    @property
    def outputs(self) -> list[str]:
        """Names of the columns that the join adds."""
        return (
            [f"{self.name}_{variant}" for variant in self.variants]
            if self.split_by
            else [self.name]
        )

    @property
    def value(self) -> str:
        """SQL expression for the value joined onto the left rows."""
        if isinstance(self.columns, str):
            return self.columns
        fields = (
            self.columns
            if self.tolerance_ms is None
            else dict.fromkeys([*self.columns, self.time])
        )
        return f"struct({', '.join(fields)})"


def _feed_to_updates(
    feed: Feed, timeline: Timeline, slots: Mapping[str, int]
) -> DataFrame:
    """Convert feed rows to updates, each holding a value and the ``_slot`` index of its output column."""
    df, slot = feed.rows, slots[feed.outputs[0]]
    if isinstance(feed.columns, str):
        df = df.where(f"{feed.columns} IS NOT NULL")
    if feed.split_by:
        cases = " ".join(
            f"WHEN {value!r} THEN {slots[name]}"
            for value, name in zip(feed.variants, feed.outputs)
        )
        df = df.where(F.col(feed.split_by).isin(*feed.variants))
        # The ELSE is unreachable, but it lets Catalyst prune this feed when filtering for left rows.
        slot = f"CASE {feed.split_by} {cases} ELSE -1 END"
    order_exprs = [f"{feed.time} AS {timeline.time}", f"{feed.tie or '0L'} AS _tie"]
    return df.selectExpr(
        *timeline.keys,
        f"{slot} AS _slot",
        *order_exprs,
        f"{feed.value} AS _{feed.name}",
    )


def _get_latest_updates(
    updates: DataFrame, group_cols: Sequence[str], time: str, feeds: Sequence[Feed]
) -> DataFrame:
    """Return the row count (``_size``) and latest update (``_update``) of each group.

    Aggregating structs makes Spark sort all rows. To avoid that, rows are first grouped by the high bits of the time
    and tiebreaker, and the low bits are packed into one ordering key, so a hash aggregate can select the latest row
    field by field. Only the few remaining candidates are compared as full structs.
    """

    def latest(column: str) -> str:
        return f"max_by({column}, _order)"

    agg_exprs = [f"{latest(name)} AS {name}" for name in (time, "_tie")]
    for feed in feeds:
        name = f"_{feed.name}"
        if isinstance(feed.columns, str):
            agg_exprs.append(f"{latest(name)} AS {name}")
        else:
            fields = [
                f"{latest(name + '.' + field)} AS {field}"
                for field in updates.schema[name].dataType.names
            ]
            agg_exprs.append(f"struct({', '.join(fields)}) AS {name}")
    high_bits = F.expr(f"shiftright(bigint({time}), 31)"), F.expr(
        "shiftright(bigint(_tie), 32)"
    )
    low_bits = F.expr(
        f"shiftleft(coalesce({time}, 0) & {2**31 - 1}L, 32) | (coalesce(_tie, 0) & {2**32 - 1}L)"
    )
    return (
        updates.withColumn("_order", low_bits)
        .groupBy(*group_cols, *high_bits)
        .agg(
            F.expr("count(*) AS _size"),
            F.expr(f"struct({', '.join(agg_exprs)}) AS _update"),
        )
        .groupBy(*group_cols)
        .agg(F.expr("sum(_size) AS _size"), F.expr("max(_update) AS _update"))
    )


def _compute_initial_chunk_state(
    merged: DataFrame, timeline: Timeline, feeds: Sequence[Feed]
) -> DataFrame:
    """Return the latest update before each chunk, per slot. Slot 0 also counts the preceding left rows in ``_rows``."""
    group_cols = [CHUNK_COLUMN, *timeline.keys, "_slot"]
    size = F.expr("count(*) AS _size")
    latest_updates = _get_latest_updates(
        merged.where("_slot IS NOT NULL"), group_cols, timeline.time, feeds
    )
    slots = (
        f"explode(sequence(0, {sum(len(feed.outputs) for feed in feeds) - 1})) AS _slot"
    )
    left_chunks = (
        merged.where("_slot IS NULL")
        .groupBy(CHUNK_COLUMN, *timeline.keys)
        .agg(size)
        .selectExpr("*", slots)
    )
    required_seeds = left_chunks.selectExpr(
        *group_cols, "IF(_slot = 0, _size, 0) AS _size", "true AS _needed"
    )
    prior_chunks = (
        Window.partitionBy(*timeline.keys, "_slot")
        .orderBy(CHUNK_COLUMN)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    state_exprs = {
        "_update": "last(_update, true)",
        "_rows": "sum(IF(_needed, _size, 0))",
    }
    return (
        union_all([required_seeds, latest_updates])
        .withColumns(
            {
                name: F.expr(agg_expr).over(prior_chunks)
                for name, agg_expr in state_exprs.items()
            }
        )
        .selectExpr(*group_cols, "_size", "_needed", "_rows", "_update.*")
    )


def _sorted_matches(
    sides: Sequence[DataFrame],
    feeds: Sequence[Feed],
    timeline: Timeline,
    slots: Mapping[str, int],
) -> DataFrame:
    """Return the left rows with their matches and row numbers, using one sort of all ``sides`` per chunk."""
    updates_first = [timeline.time, F.expr("_slot IS NULL"), "_tie"]
    merged, seeds, row_count = timeline.seeded(
        union_all([sides[0].withColumn("_rows", F.expr("1L")), *sides[1:]]),
        lambda chunked: _compute_initial_chunk_state(chunked, timeline, feeds),
        updates_first,
    )
    merged = gathered(
        union_all([merged, seeds.where("_needed")]),
        [CHUNK_COLUMN, *timeline.keys],
        row_count,
    )

    window = (
        timeline.chunk_window()
        .orderBy(*updates_first)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    state_exprs = {
        name: F.expr(f"last(IF(_slot = {slots[name]}, _{feed.name}, NULL), true)").over(
            window
        )
        for feed in feeds
        for name in feed.outputs
    }
    return merged.withColumns(
        state_exprs | {"_number": F.sum("_rows").over(window) - 1}
    ).where("_slot IS NULL")


def _try_pack_rows(side: DataFrame, timeline: Timeline) -> DataFrame | None:
    """Pack one join side into binary batches. Return None unless its values are 1 to ``MAX_VALUES`` longs or doubles."""
    group_cols = [CHUNK_COLUMN, *timeline.keys, "_slot"]
    value_field = side.schema[-1]
    slot = "_slot" if "_slot" in side.columns else LEFT_SLOT
    value_expr = (
        f"{value_field.name}.*"
        if isinstance(value_field.dataType, StructType)
        else value_field.name
    )
    df = timeline.chunked(side).selectExpr(
        *group_cols[:-1],
        f"{slot} AS _slot",
        f"{timeline.time} AS _time",
        "_tie",
        value_expr,
    )
    fields = df.schema.fields
    time_type, tie_type, *value_types = (
        field.dataType for field in fields[len(group_cols) :]
    )
    if (
        {time_type, tie_type} != {LongType()}
        or not set(value_types) <= {LongType(), DoubleType()}
        or not 0 < len(value_types) <= MAX_VALUES
    ):
        return None
    schema = StructType(
        fields[: len(group_cols)] + StructType.fromDDL(_PACK_SCHEMA).fields
    ).toNullable()
    return df.mapInArrow(lambda batches: pack_batches(batches, group_cols), schema)


def _packed_matches(
    sides: Sequence[DataFrame], feeds: Sequence[Feed], timeline: Timeline
) -> DataFrame | None:
    """Compute the result of ``_sorted_matches`` by binary search over packed rows, or return None if unsupported."""
    packed_sides = [_try_pack_rows(side, timeline) for side in sides]
    if timeline.has_bursts or any(packed is None for packed in packed_sides):
        return None
    packs, counts = materialize_with_metrics(
        union_all(packed_sides),
        rows="sum(_size)",
        untimed=f"count_if({CHUNK_COLUMN} IS NULL)",
    )
    output_types = {
        name: side.schema[-1].dataType
        for feed, side in zip(feeds, sides[1:])
        for name in feed.outputs
    }
    group_cols = [CHUNK_COLUMN, *timeline.keys]
    slots = range(len(output_types))
    summaries = packs.groupBy(*group_cols).agg(
        F.expr("sum(_size) AS _size"),
        F.expr(f"sum(IF(_slot = {LEFT_SLOT}, _size, 0)) AS _rows"),
        *(
            F.expr(f"max(IF(_slot = {slot}, _last, NULL)).words AS _seed{slot}")
            for slot in slots
        ),
    )
    prior_chunks = (
        Window.partitionBy(*timeline.keys)
        .orderBy(CHUNK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    state_exprs = {
        f"_seed{slot}": F.last(f"_seed{slot}", ignorenulls=True).over(prior_chunks)
        for slot in slots
    }
    state_exprs["_before"] = F.sum("_rows").over(prior_chunks)
    summaries, sizes = materialize_with_metrics(
        summaries.withColumns(state_exprs), largest="max(_size)"
    )
    if counts["untimed"] or (sizes["largest"] or 0) > min(
        timeline.max_chunk_rows, MAX_PACKED_CHUNK_ROWS
    ):
        return None

    seeds = ", ".join(
        [f"{LEFT_SLOT}, 0L, X''", *(f"{slot}, 1L, _seed{slot}" for slot in slots)]
    )
    seeds = summaries.where("_rows > 0").selectExpr(
        *group_cols,
        "_before",
        f"stack({len(slots) + 1}, {seeds}) AS (_slot, _size, _pack)",
    )
    num_partitions = tasks_for(packs.sparkSession, counts["rows"] or 0)
    seeded = union_all([packs.drop("_last"), seeds.where("_pack IS NOT NULL")])
    partitioned = (
        seeded.repartition(num_partitions, *group_cols)
        if num_partitions > 1
        else seeded.repartition(*group_cols)
    )
    left_schema = (
        sides[0]
        .selectExpr(*timeline.keys, timeline.time, "0L AS _number", "_left")
        .schema
    )
    schema = StructType(
        left_schema.fields
        + [StructField(name, dtype) for name, dtype in output_types.items()]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    chunk_size = timeline.chunk_size
    return partitioned.mapInArrow(
        lambda batches: match(batches, group_cols, chunk_size, arrow_schema), schema
    )


def asof_join(
    left: DataFrame,
    feeds: Sequence[Feed],
    timeline: Timeline,
    *,
    numbered: bool = False,
    dense: bool = False,
) -> DataFrame:
    """Join each ``left`` row to the latest row of every feed at or before its time, or to null if there is none.

    ``numbered`` adds a zero-based ``row_no`` to the left rows of each series, at no extra cost.

    All feeds are merged with the left rows in a single shuffle and one sort per chunk. Seed rows carry state across
    chunk boundaries, so the lookback is unbounded. Every input is read twice.

    Set ``dense`` if a task typically reads many rows of the same chunk. Inputs are then read once and shuffled as
    binary batches (see ``packs``), unless they contain bursts or values other than longs and doubles. The result is
    the same either way.
    """
    keys, time = timeline.keys, timeline.time
    slots = {
        name: slot
        for slot, name in enumerate(name for feed in feeds for name in feed.outputs)
    }
    # Nest the left columns in one struct, so each of the far more numerous update rows carries only one null for them.
    payload = [name for name in left.columns if name not in (*keys, time)]
    left_side = left.selectExpr(
        *keys,
        time,
        f"{timeline.tie or '0L'} AS _tie",
        f"struct({', '.join(payload)}) AS _left",
    )
    sides = [left_side, *(_feed_to_updates(feed, timeline, slots) for feed in feeds)]
    matched = _packed_matches(sides, feeds, timeline) if dense else None
    if matched is None:
        matched = _sorted_matches(sides, feeds, timeline, slots)

    columns = [f"_left.{name}" if name in payload else name for name in left.columns]
    for feed in feeds:
        for name in feed.outputs:
            tolerance_expr = f"IF({time} - {name}.{feed.time} <= {feed.tolerance_ms}, {name}, NULL) AS {name}"
            columns.append(name if feed.tolerance_ms is None else tolerance_expr)
    return matched.selectExpr(
        *columns, *([f"_number AS {ROW_NO_COLUMN}"] if numbered else [])
    )
