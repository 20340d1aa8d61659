"""Track the exact set of message ids that a stream has processed, stored as ranges.

The bus assigns sequential ids on publish, so the state grows with the number of gaps rather than the number of ids:
a million consecutive messages take one row. Ranges are split at id block boundaries to limit how much a task must sort.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.relational import lookup_join
from tickloom.sources.batch_tables import MergedTable

BLOCK_BITS = 20

_BLOCK_EXPR = f"shiftright(msg_id, {BLOCK_BITS}) AS block"


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent ``[first_id, last_id]`` ranges within each ``block``."""
    window_spec = "PARTITION BY block ORDER BY first_id, last_id"
    previous_max_id = f"max(last_id) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_gap_flag = ranges.selectExpr(
        "*", f"first_id - {previous_max_id} > 1 AS follows_gap"
    )
    runs = with_gap_flag.selectExpr(
        "*", f"count_if(follows_gap) OVER ({window_spec}) AS run"
    ).groupBy("block", "run")
    return runs.agg(
        F.expr("min(first_id) AS first_id"), F.expr("max(last_id) AS last_id")
    ).drop("run")


class SeenIds:
    """Processed message ids, stored under ``root``. Lookups read only earlier batches, so replays are deterministic."""

    def __init__(self, spark: SparkSession, root: str):
        self.ranges = MergedTable(
            spark,
            root,
            "block BIGINT, first_id BIGINT, last_id BIGINT",
            "block",
            merge_ranges,
        )

    def write(self, messages: DataFrame, batch_id: int) -> None:
        """Record each row's ``msg_id`` as seen."""
        ids = messages.selectExpr(
            _BLOCK_EXPR, "msg_id AS first_id", "msg_id AS last_id"
        ).distinct()
        self.ranges.write(merge_ranges(ids), batch_id)

    def _touching(self, id_range: range, batch_id: int) -> DataFrame:
        return self.ranges.before(batch_id).filter(
            f"last_id >= {id_range[0]} AND first_id <= {id_range[-1]}"
        )

    def test(self, messages: DataFrame, id_range: range, batch_id: int) -> DataFrame:
        """Return each distinct ``msg_id`` in ``messages`` with an ``is_seen`` flag. All ids must be in ``id_range``.

        Only stored ranges that overlap ``id_range`` are read. They are sorted with the ids and scanned in one pass.
        """
        ids = messages.selectExpr(
            _BLOCK_EXPR, "msg_id AS first_id", "bigint(NULL) AS last_id"
        ).distinct()
        running_max = "max(last_id) OVER (PARTITION BY block ORDER BY first_id)"
        flagged = ids.union(self._touching(id_range, batch_id)).selectExpr(
            "*", f"({running_max} >= first_id) IS TRUE AS is_seen"
        )
        return flagged.filter("last_id IS NULL").selectExpr(
            "first_id AS msg_id", "is_seen"
        )

    def count(self, id_range: range, batch_id: int) -> int:
        """Count the ids in ``id_range`` that have been seen."""
        overlap_size = (
            f"least(last_id, {id_range[-1]}) - greatest(first_id, {id_range[0]}) + 1"
        )
        return (
            merge_ranges(self._touching(id_range, batch_id))
            .selectExpr(f"sum({overlap_size})")
            .first()[0]
            or 0
        )

    def unseen(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Drop ``messages`` seen in earlier batches. Only ids are shuffled, unless there are very many redeliveries."""
        min_id, max_id = (
            messages.selectExpr("min(msg_id)", "max(msg_id)").first()
            if batch_id
            else (None, None)
        )
        if min_id is None:
            return messages
        redelivered_ids = (
            self.test(messages, range(min_id, max_id + 1), batch_id)
            .filter("is_seen")
            .drop("is_seen")
        )
        return lookup_join(
            messages, redelivered_ids, ["msg_id"], "left_anti", row_bytes=32
        )
