import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.builders import collect_dicts
from tests.llm.texts import (
    corpus,
    apply_random_edits,
    edge_case_corpus,
    random_words,
    canonicalize_rows,
    words_of,
)
from tickloom.llm import near_dedup
from tickloom.llm.corpus import distinct_texts
from tickloom.llm.near_dedup import (
    build_candidate_groups,
    find_near_duplicates,
    assign_unmatched_comparisons,
    build_weighted_vectors,
)
from tickloom.llm.weighted_minhash import SimilarityConfig, compute_minhash_signature
from tickloom.llm.words import mix_hashes


def brute_force_clusters(texts: list[str]) -> list[int]:
    """Return the cluster ID of each text, using all-pairs weighted Jaccard similarity."""
    counts = {}
    for text in texts:
        words = words_of(text.lower())
        counts[text] = Counter(
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))
        )
    doc_freq = Counter(itertools.chain.from_iterable(counts.values()))
    idf = {
        s: 0.5 + 0.5 * math.log(len(counts) / doc_freq[s]) / math.log(len(counts))
        for s in doc_freq
    }
    vectors = [
        Counter({s: (1 + math.log(tf)) * idf[s] for s, tf in counts[text].items()})
        for text in texts
    ]
    cluster_ids = list(range(len(texts)))
    for (i, first), (j, second) in itertools.combinations(enumerate(vectors), 2):
        if (
            cluster_ids[i] != cluster_ids[j]
            and (first & second).total() >= 0.8 * (first | second).total()
        ):
            low, high = sorted([cluster_ids[i], cluster_ids[j]])
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


@pytest.fixture(scope="module")
def families() -> tuple[list[str], list[int]]:
    """Return texts and cluster IDs for a large near-threshold group, an edit chain, pairs and partial overlaps."""
    rng = random.Random(1)
    base = random_words(rng, 150)
    passage = random_words(rng, 60)
    edit_chain = [random_words(rng, 200)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    originals = [random_words(rng, rng.randrange(20, 400)) for _ in range(25)]
    word_lists = [
        *(apply_random_edits(rng, base, rng.randrange(7)) for _ in range(70)),
        *edit_chain,
        *originals,
        *(apply_random_edits(rng, words, rng.randrange(8)) for words in originals),
        *(passage + random_words(rng, rng.randrange(40)) for _ in range(20)),
    ]
    short_texts = ["Two words", "two\twords", "words two", "ha " * 9, "ha " * 99]
    texts = [*map(" ".join, word_lists), "\n".join(base).upper(), *short_texts]
    rng.shuffle(texts)
    return texts, brute_force_clusters(texts)


@pytest.mark.parametrize("tile_shingles", [300_000, 4_000])
def test_clusters_match_brute_force_at_any_tile_size(spark, families, tile_shingles):
    texts, expected = families
    actual = collect_dicts(
        find_near_duplicates(corpus(spark, texts), tile_shingles=tile_shingles),
        "doc_id",
    )
    assert 20 < max(Counter(expected).values()) < 70
    assert [(row["class_id"], row["class_size"], row["kept"]) for row in actual] == [
        (cluster_id, expected.count(cluster_id), cluster_id == doc_id)
        for doc_id, cluster_id in enumerate(expected)
    ]


def test_shared_template_alone_produces_no_candidates(spark):
    rng = random.Random(3)
    template = random_words(rng, 170)
    docs = corpus(
        spark,
        (" ".join(template + [f"{n}-{i}" for i in range(15)]) for n in range(300)),
    )
    vectors = build_weighted_vectors(distinct_texts(docs), SimilarityConfig())
    assert (
        vectors.count() == 300
        and build_candidate_groups(vectors, 0.8, 10_000).isEmpty()
    )


def test_candidate_groups_exclude_dissimilar_variants(spark):
    rng = random.Random(4)
    base = random_words(rng, 300)

    def make_variant(doc_id: int, edits: int) -> str:
        positions = rng.sample(range(5, 295, 5), edits)
        return " ".join(
            f"{doc_id}-{pos}" if pos in positions else word
            for pos, word in enumerate(base)
        )

    texts = [
        make_variant(doc_id, edits)
        for doc_id, edits in enumerate([0, 1, 2] + [5] * 200)
    ]
    vectors = build_weighted_vectors(
        distinct_texts(corpus(spark, texts)), SimilarityConfig()
    )
    assert vectors.count() == 203 and brute_force_clusters(texts) == [
        0,
        0,
        0,
        *range(3, 203),
    ]
    assert {
        row["key"]
        for row in collect_dicts(build_candidate_groups(vectors, 0.8, 10_000))
    } == {0, 1, 2}


def test_single_bridge_document_merges_clusters_with_few_tile_assignments(
    spark, monkeypatch
):
    base = random_words(random.Random(6), 300)

    def make_variant(branch: int, edits: int, suffix: int) -> str:
        positions = range(10 + 6 * branch, 290, 30)[:edits]
        return " ".join(
            [
                *(
                    f"{branch}-{i}" if i in positions else word
                    for i, word in enumerate(base)
                ),
                str(suffix),
            ]
        )

    texts = [make_variant(n % 4, 8 * (n % 4 > 0), n) for n in range(600)] + [
        make_variant(3, 4, 600)
    ]
    assert brute_force_clusters(texts[:12] + texts[-1:]) == [0, 1, 2, 0] * 3 + [0]
    assignments, verify = [], near_dedup._verify
    monkeypatch.setattr(
        near_dedup,
        "_verify",
        lambda *args: assignments.append(args[0].distinct()) or verify(*args),
    )
    actual = collect_dicts(
        find_near_duplicates(corpus(spark, texts), tile_shingles=8_000), "doc_id"
    )
    assert [row["class_id"] for row in actual] == [0, 1, 2, 0] * 150 + [0]
    assert sum(df.count() for df in assignments) < 10 * len(texts)


def tiles_by_key(
    spark, members: list[tuple[float, float, bool]]
) -> dict[int, set[int]]:
    """Return the tiles assigned to each member of one candidate group, with ten members per slice.

    Each member is a tuple of its total weight, its shared weight and whether it is unmatched.
    """
    schema = "key BIGINT, total_weight DOUBLE, shared_weight DOUBLE, is_stray BOOLEAN"
    df = spark.createDataFrame(
        [(key, *member) for key, member in enumerate(members)], schema
    )
    tiles = defaultdict(set)
    for row in collect_dicts(
        assign_unmatched_comparisons(
            df.selectExpr("*", "0 AS leader", "key AS component", "1 AS load"), 0.8, 10
        )
    ):
        tiles[row["key"]].add(row["tile"])
    return tiles


def test_unmatched_member_shares_small_tile_with_every_possible_match(spark):
    rng = random.Random(5)
    totals = [rng.uniform(80, 130) for _ in range(300)]
    members = [(80.0, 80.0, True), (100.0, 100.0, False)]
    members += [
        (total, total * rng.uniform(0.8, 1), rng.random() < 0.4) for total in totals
    ]
    tiles = tiles_by_key(spark, members)
    for (i, (total, shared, is_unmatched)), (
        j,
        (other_total, _, _),
    ) in itertools.permutations(enumerate(members), 2):
        if is_unmatched and shared >= 0.8 * (total + other_total - shared):
            assert tiles[i] & tiles[j]
    assert max(Counter(itertools.chain.from_iterable(tiles.values())).values()) < 40


def test_truncated_copy_does_not_force_comparing_distant_variants_with_whole_group(
    spark,
):
    truncated = (85.0, 85.0, False)
    close = (102.0, 98.0, False)
    distant = (110.0, 90.0, True)
    tiles = tiles_by_key(spark, [truncated] + [close, distant] * 1_000)
    assert (
        set(tiles) == set(range(0, 2_001, 2)) and sum(map(len, tiles.values())) == 1_100
    )


@pytest.mark.parametrize("size", [3, 700])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(2)
    shingles = mix_hashes(np.arange(1, size + 1, dtype=np.uint64) << np.uint64(20))
    first = rng.uniform(0.5, 4, size)
    for second in (first, first * 0.5, rng.uniform(0.5, 4, size)):
        collision_rate = np.mean(
            compute_minhash_signature(shingles, first, 4_000)
            == compute_minhash_signature(shingles, second, 4_000)
        )
        assert collision_rate == pytest.approx(
            np.minimum(first, second).sum() / np.maximum(first, second).sum(), abs=0.03
        )


def test_edge_case_rows_are_clustered_with_one_row_kept_per_cluster(spark):
    actual = find_near_duplicates(edge_case_corpus(spark)).drop("text_hash").collect()
    blank = [(1, 1, 3, True), (2, 1, 3, False), (3, 1, 3, False)]
    pairs = [(4, 4, 2, True), (None, 4, 2, False), (5, 5, 2, True), (5, 5, 2, False)]
    singletons = [(doc_id, doc_id, 1, True) for doc_id in (6, 6, None, -7, 8)]
    assert canonicalize_rows(map(tuple, actual)) == canonicalize_rows(
        blank + pairs + singletons
    )
