"""Near-duplicate detection using weighted MinHash over TF-IDF shingles, with LSH banding and exact verification.

1. Deduplicate identical texts and compute each shingle's document frequency over the distinct texts.
2. Split each text's weighted MinHash signature into bands. Texts that share a band are candidates.
3. Verify candidates by exact weighted Jaccard similarity in tiles of bounded size. Each tile returns only spanning
   edges, so a cluster of variants never expands into all of its pairs.
4. Compute the duplicate classes as the connected components of those edges.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.components import connected_components, update_components
from tickloom.llm.corpus import (
    DistinctTexts,
    distinct_texts,
    explode_copies,
    filter_kept_documents,
)
from tickloom.llm.tally import KeyCounts, TotalsLookup, with_corpus_counts
from tickloom.llm.weighted_minhash import (
    ROUNDING_TOLERANCE,
    SimilarityConfig,
    compute_band_keys,
    count_shingles,
    find_spanning_edges,
)
from tickloom.llm.words import sizes_to_offsets, sum_segments
from tickloom.operators.relational import skew_join
from tickloom.session import store

# Tile capacity is measured in shingles. Each text adds this many to account for its comparison cost.
_TEXT_OVERHEAD = 500
# Relative width of a weight level. Bucketing weights this way limits a group of any size to a few thousand levels.
_WEIGHT_STEP = 0.004
# Cost of regrouping unmatched members under new leaders, in passes over the members of the large groups.
_PASSES_PER_REGROUPING = 4
_VECTORS_SCHEMA = (
    "key BIGINT, total_weight DOUBLE, shared_weight DOUBLE, load BIGINT, bands ARRAY<BIGINT>, "
    "shingles ARRAY<BIGINT>, weights ARRAY<DOUBLE>"
)


def build_weighted_vectors(
    corpus: DistinctTexts, similarity: SimilarityConfig
) -> DataFrame:
    """Compute the band keys and shingle weights of every text that could have a near duplicate.

    A shingle unique to one text cannot contribute to an overlap, so texts with too much weight in unique shingles
    can safely be dropped. For the remaining texts, unique shingles count toward the total weight but are not stored.
    """
    num_texts = corpus.count

    def count_doc_frequencies(batch: pa.RecordBatch) -> KeyCounts:
        return np.unique(
            count_shingles(batch["text"], similarity.shingle_words)[0],
            return_counts=True,
        )

    def vectorize_batch(batch: pa.RecordBatch, get_totals: TotalsLookup) -> pa.Table:
        shingles, term_freqs, bounds = count_shingles(
            batch["text"], similarity.shingle_words
        )
        doc_freqs = get_totals(0)[np.unique(shingles, return_inverse=True)[1]]
        weights = similarity.weights(term_freqs, doc_freqs, num_texts)
        total_weight = np.add.reduceat(weights, bounds[:-1])
        shared_weight = np.add.reduceat(weights * (doc_freqs > 1), bounds[:-1])
        may_match = (
            shared_weight >= (similarity.threshold - ROUNDING_TOLERANCE) * total_weight
        )
        text_slices = map(slice, bounds[:-1][may_match], bounds[1:][may_match])
        shingle_mask = (doc_freqs > 1) & np.repeat(may_match, np.diff(bounds))
        sizes = sum_segments(shingle_mask, bounds)[may_match]
        offsets = sizes_to_offsets(sizes).astype(np.int32)
        columns = {
            "key": batch["key"].filter(may_match),
            "total_weight": total_weight[may_match],
            "shared_weight": shared_weight[may_match],
            "load": sizes + _TEXT_OVERHEAD,
            "bands": pa.array(
                [
                    compute_band_keys(shingles[s], weights[s], similarity)
                    for s in text_slices
                ],
                pa.list_(pa.int64()),
            ),
            "shingles": pa.ListArray.from_arrays(
                offsets, shingles[shingle_mask].view(np.int64)
            ),
            "weights": pa.ListArray.from_arrays(offsets, weights[shingle_mask]),
        }
        return pa.table(columns)

    return store(
        with_corpus_counts(
            corpus.texts,
            corpus.total_bytes,
            [count_doc_frequencies],
            vectorize_batch,
            _VECTORS_SCHEMA,
        )
    )


def build_candidate_groups(
    vectors: DataFrame, threshold: float, tile_shingles: int
) -> DataFrame:
    """Return each ``key`` and its weights per ``leader``. Two texts that share a band and may match share a leader.

    The leader of an LSH bucket is its most typical text: the one with the most common, and therefore lowest-weight,
    shingles. Buckets with the same leader are merged into one group, so a cluster that shares many bands is collected
    roughly once. Each group is partitioned into tile-sized ``slices``, and every member is assigned a ``slice``.

    A text's overlap with another is at most its shared weight. The other text adds at least its unique weight to the
    union, and at least its weight in excess of that overlap. A text is pruned from a bucket if it misses the threshold
    even with the bucket's minimum values for both. This removes the many texts that share only a template, as well as
    the distant variants in a cluster.
    """
    band_entries = vectors.selectExpr(
        "explode(bands) AS band", "key", "load", "total_weight", "shared_weight"
    )
    typicality = f"(load - {_TEXT_OVERHEAD}) / total_weight"
    buckets = band_entries.groupBy("band").agg(
        F.expr(f"IF(count(*) > 1, min_by(key, (-{typicality}, key)), NULL) AS leader"),
        F.expr("min(total_weight - shared_weight) AS least_private"),
        F.expr("min(total_weight) AS least_total"),
    )
    min_union_weight = (
        "total_weight + greatest(least_private, least_total - shared_weight)"
    )
    may_match = (
        f"shared_weight >= {threshold - ROUNDING_TOLERANCE}D * ({min_union_weight})"
    )
    candidates = skew_join(
        band_entries, buckets.filter("leader IS NOT NULL"), ["band"]
    ).filter(may_match)
    members = store(
        candidates.select(
            "leader", "key", "load", "total_weight", "shared_weight"
        ).distinct()
    )
    slice_counts = members.groupBy("leader").agg(
        F.expr(f"least(ceil(sum(load) / {tile_shingles}), count(*)) AS slices")
    )
    with_slice_counts = skew_join(members, slice_counts, ["leader"])
    return store(
        with_slice_counts.selectExpr("*", "pmod(xxhash64(key), slices) AS slice")
    )


def _verify(seats: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Compare the texts in each tile and return the verified spanning edges.

    Each row of ``seats`` assigns a ``key`` and its ``component`` to a ``tile`` of a ``leader``. The skew join spreads
    the vector replication for hot keys, such as the leader of a very large cluster, across many tasks.
    """
    tiles = skew_join(store(seats.distinct()), vectors.drop("load"), ["key"]).groupBy(
        "leader", "tile"
    )
    return store(
        tiles.applyInArrow(
            lambda tile: find_spanning_edges(tile, threshold), "a BIGINT, b BIGINT"
        )
    )


def _assign_leader_comparisons(groups: DataFrame) -> DataFrame:
    """Assign each slice from ``build_candidate_groups`` to a tile together with its leader."""
    assignments = groups.selectExpr(
        "leader", "slice AS tile", "explode(array(key, leader)) AS key"
    )
    return assignments.withColumn("component", F.col("key"))


def _with_component(
    rows: DataFrame, components: DataFrame, node_col: str, output_col: str = "component"
) -> DataFrame:
    labels = components.select(
        F.col("node").alias(node_col), F.col("component").alias(output_col)
    )
    return skew_join(rows, labels, [node_col], "left").withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def _get_large_group_members(groups: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of multi-slice groups with their ``component``.

    ``is_stray`` flags unmatched members, meaning those outside their leader's component.
    """
    members = store(_with_component(groups.filter("slices > 1"), components, "key"))
    with_leader_component = _with_component(members, components, "leader", "home")
    return store(with_leader_component.selectExpr("*", "component != home AS is_stray"))


def _with_cross_component_weights(members: DataFrame, vectors: DataFrame) -> DataFrame:
    """Reduce each unmatched member's ``shared_weight`` to the weight of the shingles it shares with other components.

    Only cross-component pairs still need comparing, so shingles confined to one component are treated as unique.
    """
    texts = members.groupBy("key", "component").agg(
        F.bool_or("is_stray").alias("is_stray")
    )
    entries = vectors.join(texts.hint("merge"), "key").selectExpr(
        *texts.columns, "inline(arrays_zip(shingles, weights)) AS (shingle, weight)"
    )
    shingles = entries.groupBy("shingle").agg(
        F.expr("min(component) < max(component) AS is_outward")
    )
    unmatched_shingles = skew_join(
        store(entries.filter("is_stray").select("key", "shingle", "weight")),
        shingles,
        ["shingle"],
    )
    cross_component_weights = unmatched_shingles.groupBy("key").agg(
        F.expr("sum(IF(is_outward, weight, 0D)) AS outward_weight")
    )
    weighted_members = members.join(
        cross_component_weights.hint("merge"), "key", "left"
    )
    return store(
        weighted_members.withColumn(
            "shared_weight", F.coalesce("outward_weight", "shared_weight")
        )
    )


def _assign_join_roles(
    members: DataFrame, threshold: float, tile_shingles: int
) -> DataFrame:
    """Emit a build-side row for every member and a probe-side row (``is_guest``) for every unmatched member.

    ``level`` buckets the member's own weight on the build side, and the maximum weight it can match on the probe side.
    """
    max_match_weight = f"shared_weight * {1 + 1 / (threshold - 2 * ROUNDING_TOLERANCE)}D - total_weight"
    roles = members.selectExpr(
        "*",
        f"stack(2, false, total_weight, true, {max_match_weight}) AS (is_guest, weight)",
    )
    level_expr = f"floor(ln(weight) / {_WEIGHT_STEP}D) AS level"
    load_expr = f"least(load, {tile_shingles}) AS load"
    valid_roles = roles.filter("weight > 0 AND (is_stray OR NOT is_guest)")
    return valid_roles.selectExpr(
        "leader", "key", "component", "is_guest", level_expr, load_expr
    )


def _aggregate_load_by_level(roles: DataFrame) -> DataFrame:
    """Sum the build-side (``hosts``) and probe-side (``guests``) load per group and level.

    ``hosts_up_to`` and ``guests_from`` are running totals in ascending and descending level order, respectively.
    """
    group_window = Window.partitionBy("leader")
    return (
        roles.groupBy("leader", "level")
        .agg(
            F.expr("sum(IF(is_guest, 0, load)) AS hosts"),
            F.expr("sum(IF(is_guest, load, 0)) AS guests"),
        )
        .withColumn("hosts_up_to", F.sum("hosts").over(group_window.orderBy("level")))
        .withColumn(
            "guests_from", F.sum("guests").over(group_window.orderBy(F.desc("level")))
        )
    )


def _estimate_unmatched_passes(
    members: DataFrame, threshold: float, tile_shingles: int
) -> float:
    """Estimate the cost of ``assign_unmatched_comparisons`` in passes over all members, without materializing it."""
    passes_expr = f"sum(double(guests) * hosts_up_to) / {tile_shingles} / sum(hosts)"
    return (
        _aggregate_load_by_level(_assign_join_roles(members, threshold, tile_shingles))
        .selectExpr(passes_expr)
        .first()[0]
        or 0.0
    )


def assign_unmatched_comparisons(
    members: DataFrame, threshold: float, tile_shingles: int
) -> DataFrame:
    """Assign tiles that compare each unmatched member (``is_stray``) with all group members within its weight bound.

    The combined weight of two matching texts is at most ``1 + 1 / threshold`` times their overlap, which bounds the
    weight of any text an unmatched member can match. All members are split into build-side slices by ascending weight,
    and unmatched members into probe-side slices by descending bound. Each probe slice is paired only with the build
    slices below its bound. As a result, a cluster's distant variants are compared with its few abridged copies, but
    not with each other or with the rest of the cluster.
    """
    roles = _assign_join_roles(members, threshold, tile_shingles)
    levels = _aggregate_load_by_level(roles).filter(
        "hosts_up_to > 0 AND guests_from > 0"
    )
    position_expr = "IF(is_guest, guests_from - pmod(xxhash64(key), guests), hosts_up_to - pmod(xxhash64(key), hosts))"
    assignments = skew_join(roles, levels, ["leader", "level"]).selectExpr(
        "*",
        f"({position_expr} - 1) DIV {tile_shingles} AS own",
        f"explode(sequence(0, (IF(is_guest, hosts_up_to, guests_from) - 1) DIV {tile_shingles})) AS other",
    )
    tile_expr = (
        "IF(is_guest, shiftleft(other, 32) + own, shiftleft(own, 32) + other) AS tile"
    )
    return assignments.selectExpr("leader", "key", "component", tile_expr)


def _find_duplicate_components(
    vectors: DataFrame, threshold: float, tile_shingles: int
) -> DataFrame:
    """Return the ``node`` and ``component`` of every text that has a near duplicate.

    Each slice is first verified together with its leader, which resolves all single-slice groups and most of a large
    cluster. In the final step, members not connected to their leader are compared with the rest of their group. Every
    candidate pair that may match is therefore connected or checked, and only the final step can be superlinear.

    Unmatched members that share the same edits would need many comparisons, so between the two steps they are
    regrouped under new leaders. This repeats while it halves the remaining comparisons and costs less than running
    them. Regrouping does not affect the resulting classes.
    """
    initial_groups = groups = build_candidate_groups(vectors, threshold, tile_shingles)
    components = connected_components(
        _verify(_assign_leader_comparisons(groups), vectors, threshold)
    )
    if groups.filter("slices > 1").isEmpty():
        return components
    members = pending_members = _get_large_group_members(groups, components)
    passes = _estimate_unmatched_passes(members, threshold, tile_shingles)
    previous_passes = math.inf
    while _PASSES_PER_REGROUPING < passes <= previous_passes / 2:
        unmatched_vectors = vectors.drop("shingles", "weights").join(
            pending_members.filter("is_stray").hint("merge"), "key", "left_semi"
        )
        groups = build_candidate_groups(
            store(unmatched_vectors), threshold, tile_shingles
        )
        components = update_components(
            components, _verify(_assign_leader_comparisons(groups), vectors, threshold)
        )
        pending_members = _get_large_group_members(groups, components)
        members = _with_cross_component_weights(
            _get_large_group_members(initial_groups, components), vectors
        )
        passes, previous_passes = (
            _estimate_unmatched_passes(members, threshold, tile_shingles),
            passes,
        )
    if not passes:
        return components
    return update_components(
        components,
        _verify(
            assign_unmatched_comparisons(members, threshold, tile_shingles),
            vectors,
            threshold,
        ),
    )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = 300_000,
) -> DataFrame:
    """Group transitively connected near duplicates into classes and mark one document per class to keep.

    Returns one row per input row: ``doc_id``, ``class_id`` (the lowest id in the class, which is the kept row),
    ``class_size``, ``kept`` and ``text_hash``. Matching ignores case and the type of whitespace. Texts shorter than a
    shingle match only texts with the same words, and null, empty and blank texts form one class. Exactly one row per
    class is kept, even if that row is duplicated; null ids sort last. ``tile_shingles`` bounds per-task memory and
    does not affect the result.
    """
    corpus = distinct_texts(docs)
    components = _find_duplicate_components(
        build_weighted_vectors(corpus, similarity), similarity.threshold, tile_shingles
    )
    members = store(_with_component(corpus.members, components, "representative"))
    classes = members.groupBy("component").agg(
        F.min("doc_id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        F.expr("min_by(key, struct(doc_id IS NULL, doc_id, key)) AS keeper"),
    )
    return explode_copies(
        skew_join(members, classes, ["component"]), members
    ).selectExpr(
        "doc_id",
        "class_id",
        "class_size",
        "key = keeper AND copy = 1 AS kept",
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` marks as kept, with all their columns."""
    return filter_kept_documents(docs, find_near_duplicates(docs, similarity))
