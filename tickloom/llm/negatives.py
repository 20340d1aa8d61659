"""Mine hard negatives for contrastive training: rows with a different label that score almost as high as a positive.

The search is exact. Anchors and candidates are hash-partitioned into blocks by id, so frequent labels and duplicate
vectors cannot cause skew, and every anchor block is paired with every candidate block. Within each pair, tiles of the
quantized vectors are multiplied with Strassen's algorithm, and the scores are streamed into top-k heaps that Spark
then merges. The first pass finds the top positives per anchor. Each positive defines a score window, and the second
pass finds the top negatives per window.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.embeddings import QUANTIZATION_SCALE, as_matrix, valid_vectors
from tickloom.llm.heaps import TopKHeaps
from tickloom.llm.strassen import strassen_product
from tickloom.llm.words import sizes_to_offsets
from tickloom.operators.relational import top_k
from tickloom.session import store

_TILE_ANCHORS, _TILE_CANDIDATES = 128, 1024
# Per-row memory overhead in addition to the vector, measured in vector components.
_ROW_OVERHEAD = 32
_POSITIVES_SCHEMA = "anchor_id BIGINT, positive_id BIGINT, positive_score BIGINT"
_NEGATIVES_SCHEMA = f"{_POSITIVES_SCHEMA}, negative_id BIGINT, negative_score BIGINT"


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings, including the number of ``positives`` per anchor and ``negatives`` per positive.

    A negative must score between ``low_percent`` and ``high_percent`` of its positive's score, inclusive. Scores are
    inner products of vectors quantized as ``floor(scale * component)``.
    """

    positives: int = 5
    negatives: int = 5
    low_percent: int = 80
    high_percent: int = 100
    scale: int = QUANTIZATION_SCALE


class _EmbeddingBlock:
    """A block of embedding rows, deduplicated and sorted by id."""

    def __init__(self, rows: pa.Table, dimensions: int):
        rows = rows.sort_by(
            [(name, "ascending") for name in ("vec_id", "label", "vector_hash")]
        )
        self.ids, first_indices = np.unique(
            rows["vec_id"].to_numpy(), return_index=True
        )
        self.rows = rows.take(first_indices)
        self.labels, self.vectors = self.rows["label"].to_numpy(), as_matrix(
            self.rows["vector"], dimensions
        )


def _iter_scored_tiles(
    anchors: _EmbeddingBlock, candidates: _EmbeddingBlock, same_labels: bool
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the anchor indices, ascending candidate indices and score matrix of each tile.

    With ``same_labels``, skip candidates whose label matches no anchor in the tile.
    """
    label_order = np.argsort(anchors.labels, kind="stable")
    all_candidates = np.arange(len(candidates.ids))
    for row_start in range(0, len(label_order), _TILE_ANCHORS):
        rows = label_order[row_start : row_start + _TILE_ANCHORS]
        eligible_candidates = (
            all_candidates[np.isin(candidates.labels, anchors.labels[rows])]
            if same_labels
            else all_candidates
        )
        for column_start in range(0, len(eligible_candidates), _TILE_CANDIDATES):
            columns = eligible_candidates[
                column_start : column_start + _TILE_CANDIDATES
            ]
            yield rows, columns, strassen_product(
                anchors.vectors[rows], candidates.vectors[columns].T
            )


def _select_top_positives(
    anchors: _EmbeddingBlock, candidates: _EmbeddingBlock, mining: MiningConfig
) -> pa.Table:
    heaps = TopKHeaps(len(anchors.ids), mining.positives)
    for rows, columns, scores in _iter_scored_tiles(
        anchors, candidates, same_labels=True
    ):
        labels_match = anchors.labels[rows, None] == candidates.labels[columns]
        ids_differ = anchors.ids[rows, None] != candidates.ids[columns]
        heaps.offer_rows(
            rows, scores, labels_match & ids_differ, candidates.ids[columns]
        )
    rows, scores, ids = heaps.entries()
    return pa.table(
        {"anchor_id": anchors.ids[rows], "positive_id": ids, "positive_score": scores}
    )


def _select_top_negatives(
    anchors: _EmbeddingBlock, candidates: _EmbeddingBlock, mining: MiningConfig
) -> pa.Table:
    window_counts = pc.list_value_length(anchors.rows["windows"]).to_numpy()
    positive_ids, positive_scores, min_scores, max_scores = map(
        np.asarray, pc.list_flatten(anchors.rows["windows"]).flatten()
    )
    heaps = TopKHeaps(len(min_scores), mining.negatives)
    window_offsets = sizes_to_offsets(window_counts)
    for rows, columns, scores in _iter_scored_tiles(
        anchors, candidates, same_labels=False
    ):
        labels_differ = anchors.labels[rows, None] != candidates.labels[columns]
        for slot in range(window_counts[rows].max()):
            has_window = window_counts[rows] > slot
            windows = window_offsets[rows[has_window]] + slot
            slot_scores = scores[has_window]
            in_window = (slot_scores >= min_scores[windows, None]) & (
                slot_scores <= max_scores[windows, None]
            )
            heaps.offer_rows(
                windows,
                slot_scores,
                labels_differ[has_window] & in_window,
                candidates.ids[columns],
            )
    windows, scores, ids = heaps.entries()
    positives = {
        "positive_id": positive_ids[windows],
        "positive_score": positive_scores[windows],
    }
    anchor_ids = np.repeat(anchors.ids, window_counts)[windows]
    return pa.table(
        {
            "anchor_id": anchor_ids,
            **positives,
            "negative_id": ids,
            "negative_score": scores,
        }
    )


@dataclass(frozen=True)
class _Grid:
    """Partition grid for the cross join of anchor blocks and candidate blocks."""

    dimensions: int
    anchor_blocks: int
    candidate_blocks: int

    @classmethod
    def over(cls, rows: DataFrame, block_bytes: int) -> "_Grid":
        """Build the coarsest grid that gives every core a cell and keeps block sizes near ``block_bytes``."""
        with_norms = rows.selectExpr(
            "*",
            "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x)) AS norm",
        )
        agg_exprs = (
            "count(*)",
            "count_if(is_anchor)",
            "max(size(vector))",
            "max(norm * int(is_anchor)) * max(norm)",
        )
        num_rows, num_anchors, dimensions, score_bound = (
            value or 0 for value in with_norms.selectExpr(*agg_exprs).first()
        )
        if score_bound >= 0.999 * 2**63:
            raise ValueError(
                "scores of these vectors may not fit 64 bits; normalise them or choose a smaller scale"
            )
        rows_per_block = max(block_bytes // (8 * (dimensions + _ROW_OVERHEAD)), 1)
        anchor_blocks = num_anchors // rows_per_block + 1
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        return cls(
            dimensions,
            anchor_blocks,
            max(num_rows // rows_per_block + 1, num_cores // anchor_blocks),
        )

    def search(
        self,
        anchors: DataFrame,
        candidates: DataFrame,
        kernel: Callable[[_EmbeddingBlock, _EmbeddingBlock], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``kernel`` to the anchor block and candidate block of each grid cell."""
        height = self.anchor_blocks
        width = self.candidate_blocks

        def group_by_cell(rows: DataFrame, first_cell: str, num_cells: int, step: int):
            replicated = rows.selectExpr(
                "*",
                f"explode(sequence({first_cell}, {first_cell} + {(num_cells - 1) * step}, {step})) AS cell",
            )
            return replicated.repartitionById(height * width, F.col("cell")).groupBy(
                "cell"
            )

        def search_cell(anchor_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
            return kernel(
                _EmbeddingBlock(anchor_rows, self.dimensions),
                _EmbeddingBlock(candidate_rows, self.dimensions),
            )

        anchor_groups = group_by_cell(
            anchors, f"pmod(hash(vec_id), {height}) * {width}", width, 1
        )
        candidate_groups = group_by_cell(
            candidates, f"pmod(hash(vec_id), {width})", height, width
        )
        return anchor_groups.cogroup(candidate_groups).applyInArrow(search_cell, schema)


def _compute_negative_score_bounds(
    positives: DataFrame, mining: MiningConfig
) -> DataFrame:
    """Collect the positives per anchor ``vec_id``, each with the minimum and maximum score for its negatives."""
    bound_template = "CAST(positive_score AS DECIMAL(20)) * {} / 100"
    low = f"ceil({bound_template.format(mining.low_percent)})"
    high = f"floor({bound_template.format(mining.high_percent)})"
    window_expr = f"struct(positive_id, positive_score, bigint({low}) AS low, bigint({high}) AS high)"
    return positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.expr(f"collect_list({window_expr}) AS windows")
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Callable[[Column], Column],
    mining: MiningConfig = MiningConfig(),
    block_bytes: int = 2**25,
) -> DataFrame:
    """For each anchor-positive pair, find the top-scoring rows with a different label within the score window.

    Anchors are the rows whose id satisfies ``is_anchor``. Their positives are the top-scoring other rows with the same
    integer ``label``. Rows are ranked by descending score, then ascending id. Returns ``anchor_id``, ``positive_id``,
    the negative's 1-based ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``. An anchor without
    positives produces no rows. Neither does a positive with an empty window, such as one that scores below zero.

    Rows with a null id, label or vector, or with a null or non-finite component, are excluded. Shorter vectors,
    including empty ones, are zero-padded. Rows are deduplicated by id, keeping the lowest label and then the lowest
    vector hash. Other columns are ignored, and empty input gives an empty result. Raises ``ValueError`` if a score
    could overflow 64 bits. ``block_bytes`` bounds per-task memory and does not affect the result.
    """
    labelled = valid_vectors(
        embeddings, mining.scale, label=embeddings["label"].cast("long")
    )
    derived_columns = {
        "is_anchor": is_anchor(F.col("vec_id")),
        "vector_hash": F.xxhash64("vector"),
    }
    rows = store(
        labelled.filter("vec_id IS NOT NULL AND label IS NOT NULL").withColumns(
            derived_columns
        )
    )
    grid = _Grid.over(rows, block_bytes)
    anchors = rows.filter("is_anchor")

    cell_results = grid.search(
        anchors,
        rows,
        lambda *blocks: _select_top_positives(*blocks, mining),
        _POSITIVES_SCHEMA,
    )
    positives = top_k(
        cell_results,
        ["anchor_id"],
        [F.desc("positive_score"), "positive_id"],
        mining.positives,
        "rank",
    )
    anchors = store(
        anchors.join(
            _compute_negative_score_bounds(positives, mining).hint("merge"), "vec_id"
        )
    )

    cell_results = grid.search(
        anchors,
        rows,
        lambda *blocks: _select_top_negatives(*blocks, mining),
        _NEGATIVES_SCHEMA,
    )
    pair_keys = ["anchor_id", "positive_id"]
    negatives = top_k(
        cell_results,
        pair_keys,
        [F.desc("negative_score"), "negative_id"],
        mining.negatives,
        "rank",
    )
    return negatives.select(
        *pair_keys, "rank", "negative_id", "positive_score", "negative_score"
    )
