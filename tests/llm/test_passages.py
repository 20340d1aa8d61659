import itertools
import random
from collections import defaultdict
from collections.abc import Container
from functools import partial

import numpy as np
import pytest

from tests.builders import collect_dicts
from tests.compare import run_sql
from tests.llm.texts import (
    corpus,
    apply_random_edits,
    edge_case_corpus,
    edge_case_rows,
    random_words,
    canonicalize_rows,
    words_of,
)
from tickloom.llm import jobs, tally
from tickloom.llm.chaining import (
    Aligner,
    Alignment,
    Anchor,
    collinear_chains,
    merge_anchors,
)
from tickloom.llm.corpus import distinct_texts
from tickloom.llm.passages import remove_passages, find_repeated_passages
from tickloom.llm.seeds import find_anchors_and_long_seeds
from tickloom.llm.surroundings import Surroundings
from tickloom.llm.tally import with_corpus_counts


def edit_distance(first: list[str], second: list[str]) -> int:
    second_words = np.array(second, object)
    offsets = np.arange(len(second) + 1)
    row = offsets
    for word in first:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (second_words != word))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def assert_sound_and_complete(texts: list[str], passages: list[dict]) -> None:
    """Assert that each passage aligns as reported and every 50-word run repeated from an earlier text is covered."""
    covered = {}
    for row in passages:
        text = texts[row["doc_id"]].lower()
        target = words_of(text[row["start"] : row["end"]])
        source = words_of(
            texts[row["source_doc_id"]][row["source_start"] : row["source_end"]].lower()
        )
        assert (
            row["source_doc_id"] < row["doc_id"] and len(target) == row["n_words"] >= 50
        )
        assert (
            target == source or edit_distance(target, source) <= row["edits"]
        ) and 5 * row["edits"] <= len(target)
        word_offset = len(words_of(text[: row["start"]]))
        covered.setdefault(row["doc_id"], set()).update(
            range(word_offset, word_offset + len(target))
        )
    first_doc_by_hash = {}
    for doc_id, words in enumerate(words_of(text.lower()) for text in texts):
        shingle_hashes = (
            hash(tuple(words[pos : pos + 50])) for pos in range(len(words) - 49)
        )
        repeats = {
            pos
            for pos, key in enumerate(shingle_hashes)
            if first_doc_by_hash.setdefault(key, doc_id) < doc_id
        }
        assert {pos + offset for pos in repeats for offset in range(50)} <= covered.get(
            doc_id, set()
        )


def test_matches_merge_only_along_their_diagonal():
    matches = np.array(
        [[12, 2, 5], [10, 0, 7], [17, 7, 1], [19, 9, 3], [0, 10, 7], [11, 0, 7]]
    )
    assert merge_anchors(matches) == [(0, 10, 7), (10, 0, 8), (11, 0, 7), (19, 9, 3)]


@pytest.mark.parametrize("seed", range(5))
def test_first_chain_score_matches_quadratic_reference(seed):
    rng = random.Random(seed)
    anchors = sorted(
        {
            Anchor(rng.randrange(300), rng.randrange(300), rng.randint(3, 20))
            for _ in range(120)
        }
    )

    def gap_cost(prev: Anchor, current: Anchor) -> float:
        gaps = [current[axis] - prev[axis] - prev.length for axis in (0, 1)]
        return 0.25 * sum(gaps) if min(gaps) >= 0 else float("inf")

    best = []
    for anchor in anchors:
        best.append(
            anchor.length
            + max(
                [
                    0,
                    *(
                        score - gap_cost(prev, anchor)
                        for prev, score in zip(anchors, best)
                    ),
                ]
            )
        )
    chains = list(collinear_chains(anchors, 0.25))
    assert sum(a.length for a in chains[0]) - sum(
        itertools.starmap(gap_cost, itertools.pairwise(chains[0]))
    ) == max(best)
    assert sorted(itertools.chain(*chains)) == anchors


def test_alignment_spans_edits_and_splits_at_unrelated_text():
    source = list(range(200))
    words = [
        -1,
        -2,
        *source[:30],
        -3,
        *source[31:60],
        *source[61:100],
        *range(-140, -100),
        *source[140:],
        -4,
    ]
    chain = [Anchor(12, 10, 7), Anchor(72, 71, 7), Anchor(151, 150, 7)]
    actual = list(Aligner(words, source, 0.8, 30).align(chain))
    assert actual == [Alignment(2, 101, 0, 100, 2), Alignment(141, 201, 140, 200, 0)]


def test_seed_extension_finds_same_earliest_source_as_full_edit_distance():
    def compute_extensions(
        target: list[int], source: list[int]
    ) -> list[tuple[int, int]]:
        row = list(range(len(source) + 1))
        edits_by_length = {0: 0}
        for length, word in enumerate(target, 1):
            prev_row, row = row, [length]
            for pos, source_word in enumerate(source):
                row.append(
                    min(
                        prev_row[pos] + (word != source_word),
                        prev_row[pos + 1] + 1,
                        row[pos] + 1,
                    )
                )
                if word == source_word:
                    edits_by_length[length] = min(
                        edits_by_length.get(length, prev_row[pos]), prev_row[pos]
                    )
        return list(edits_by_length.items())

    def is_passage(target: list, source: list) -> bool:
        pairs = itertools.product(*map(compute_extensions, target, source))
        return any(
            left + 4 + right >= max(50, 5 * (l_edits + r_edits))
            for (left, l_edits), (right, r_edits) in pairs
        )

    def is_detected(target: list, source: list) -> bool:
        texts = ([*left[::-1], *"seed", *right] for left, right in (target, source))
        return (
            extender.passage_through(*texts, Anchor(len(target[0]), len(source[0]), 4))
            is not None
        )

    rng = random.Random(4)
    extender = Surroundings(50, 0.8)
    templates = [
        [rng.choices(range(20), k=size) for size in (left, 52 - left)]
        for left in (0, 10, 26, 40)
    ]
    flanks = [
        [
            apply_random_edits(rng, flank, len(flank) // 6)
            for flank in rng.choice(templates)
        ]
        for _ in range(60)
    ]
    actual = {
        n: earlier
        for n in range(60)
        for earlier in reversed(range(n))
        if is_detected(flanks[n], flanks[earlier])
    }
    expected = {
        n: earlier
        for n in range(60)
        for earlier in reversed(range(n))
        if is_passage(flanks[n], flanks[earlier])
    }
    assert actual == expected and 10 < len(expected) < 50


@pytest.mark.parametrize(
    ("min_words", "min_identity"), [(50, 0.8), (23, 0.9), (12, 0.7), (30, 1.0)]
)
def test_seed_prefilters_have_no_false_negatives(min_words, min_identity):
    rng = random.Random(6)
    extender = Surroundings(min_words, min_identity)
    seed = [500] * extender.seed_words
    edits = round(min_words * (1 - min_identity) / 4)
    templates = [
        [rng.choices(range(400), k=size) for size in (left, min_words - left)]
        for left in (3, min_words - 3)
    ]
    flanks = [
        [
            apply_random_edits(rng, flank, min(edits, len(flank) // 3))
            for flank in rng.choice(templates)
        ]
        for _ in range(30)
    ]
    texts = [[*left, *seed, *right] for left, right in flanks]
    word_ids = {}
    codes = np.zeros(32 * extender.width, np.uint32)
    seed_positions = extender.width * np.arange(1, 31)
    for pos, (left, _), text in zip(seed_positions, flanks, texts):
        codes[pos - len(left) :][: len(text)] = [
            2 * word_ids.setdefault(word, len(word_ids)) + 1 for word in text
        ]
    target_codes = np.where(codes, codes, 2)
    pairs = list(itertools.product(range(30), repeat=2))
    anchors = (
        Anchor(len(flanks[a][0]), len(flanks[b][0]), len(seed)) for a, b in pairs
    )
    expected = np.array(
        [
            bool(extender.passage_through(texts[a], texts[b], c))
            for (a, b), c in zip(pairs, anchors)
        ]
    )

    target_pos, source_pos = seed_positions[np.array(pairs).T]
    assert (
        extender.align(
            target_codes,
            codes,
            target_pos,
            source_pos,
            np.full(len(target_pos), len(seed)),
        )
        == expected
    ).all()
    for mask in (
        extender.may_align(target_codes, codes, source_pos, target_pos),
        extender.screen(target_codes, codes, seed_positions, seed_positions).ravel(),
    ):
        assert expected.sum() > 100 and mask[expected].all()


def test_injected_passages_are_detected_and_removed_at_exact_word_boundaries(spark):
    rng = random.Random(1)
    passage = random_words(rng, 300)
    fragmented = random_words(rng, 50)
    injected = [
        passage,
        passage[100:150],
        passage[100:149],
        passage[:10] + apply_random_edits(rng, passage[10:290], 18) + passage[290:],
        fragmented[:35],
        fragmented[15:],
        fragmented,
        [word.upper() for word in fragmented],
        random_words(rng, 60) * 3,
        [],
    ]
    prefixes, suffixes = (
        [" ".join(f"{tag}{n}é{i}" for i in range(140 * (n % 3))) for n in range(10)]
        for tag in "<>"
    )
    texts = [
        f"{prefixes[n]} {' '.join(words)}\n{suffixes[n]}"
        for n, words in enumerate(injected)
    ]
    docs = corpus(spark, texts)
    passages = find_repeated_passages(docs)
    actual = collect_dicts(passages, "doc_id")
    assert [(row["doc_id"], row["source_doc_id"]) for row in actual] == [
        (1, 0),
        (3, 0),
        (7, 6),
    ]
    assert_sound_and_complete(texts, actual)
    cleaned = [
        f"{prefixes[n]} \n{suffixes[n]}" if n in (1, 3, 7) else text
        for n, text in enumerate(texts)
    ]
    assert [
        row["text"] for row in collect_dicts(remove_passages(docs, passages), "doc_id")
    ] == cleaned


def numbered(prefix: str, count: int) -> list[str]:
    """Return `count` synthetic words that are unique to `prefix`."""
    return [f"{prefix}-{n}" for n in range(count)]


def replace_words(words: list[str], positions: Container[int]) -> list[str]:
    return [
        f"{word}-changed" if n in positions else word for n, word in enumerate(words)
    ]


def embed_in_filler(passages: list[list[str]]) -> list[str]:
    return [
        " ".join(numbered(f"<{n}", 9 * (n % 3)) + words + numbered(f">{n}", 9))
        for n, words in enumerate(passages)
    ]


@pytest.mark.parametrize(
    "blocks",
    [{}, {"block_bytes": 4_000, "fan_in": 4}],
    ids=["one block", "relayed blocks"],
)
def test_detects_edited_copy_when_earlier_texts_quote_all_fragments(
    spark, monkeypatch, blocks
):
    monkeypatch.setattr(
        "tickloom.llm.seeds.with_corpus_counts", partial(with_corpus_counts, **blocks)
    )
    passage = numbered("word", 80)
    texts = embed_in_filler(
        [*[passage[:45], passage[35:]] * 40, passage, replace_words(passage, [40])]
    )
    actual = collect_dicts(find_repeated_passages(corpus(spark, texts)))
    assert [
        (row["doc_id"], row["source_doc_id"], row["n_words"], row["edits"])
        for row in actual
    ] == [(81, 80, 80, 1)]
    assert_sound_and_complete(texts, actual)


@pytest.mark.parametrize(
    "sheet_bytes", [2**25, 4_000], ids=["one sheet", "many sheets"]
)
def test_detects_passage_when_all_seeds_first_occur_elsewhere(
    spark, monkeypatch, sheet_bytes
):
    monkeypatch.setattr("tickloom.llm.holders.SHEET_BYTES", sheet_bytes)
    quoted = numbered("quoted", 60)
    fragmented = numbered("strewn", 54)
    gapped = numbered("parted", 75)
    quotes = [quoted[:30], gapped[:30], gapped[45:]] * 20 + [
        fragmented[pos : pos + 4] for pos in range(51)
    ]
    copies = [
        replace_words(quoted, range(30, 59, 4)),
        replace_words(fragmented, range(4, 54, 5)),
        replace_words(gapped, range(30, 45)),
    ]
    texts = embed_in_filler([*quotes, quoted, fragmented, gapped, *copies])
    actual = collect_dicts(find_repeated_passages(corpus(spark, texts)), "doc_id")
    matches = [
        (row["doc_id"], row["source_doc_id"], row["n_words"], row["edits"])
        for row in actual
    ]
    assert matches == [(114, 111, 50, 5), (115, 112, 54, 10), (116, 113, 75, 15)]
    assert_sound_and_complete(texts, actual)


def test_detects_copies_regardless_of_edit_distribution(spark):
    cases = [
        (size, range(step - 2, size - 1, step))
        for size in (50, 64, 100, 700)
        for step in (5, 6, 7, 8, 12)
    ]
    cases += [
        (50, range(10, 50, 4)),
        (50, range(1, 21, 2)),
        (75, range(30, 45)),
        (122, range(49, 73)),
    ]
    originals = [numbered(f"text{n}", size) for n, (size, _) in enumerate(cases)]
    texts = embed_in_filler(
        originals
        + [
            replace_words(words, positions)
            for words, (_, positions) in zip(originals, cases)
        ]
    )
    actual = collect_dicts(find_repeated_passages(corpus(spark, texts)))
    assert_sound_and_complete(texts, actual)
    for doc_id, (size, _) in enumerate(cases):
        lengths = [row["n_words"] for row in actual if row["source_doc_id"] == doc_id]
        assert max(lengths, default=0) >= max(size - 8, 50), cases[doc_id]


def test_detects_all_copies_with_max_allowed_random_edits(spark):
    rng = random.Random(3)
    pairs = [
        (
            words := numbered(f"text{n}", 50 + n % 15),
            apply_random_edits(rng, words, len(words) // 5),
        )
        for n in range(300)
    ]
    pairs = [
        (a, b)
        for a, b in pairs
        if (a[0], a[-1]) == (b[0], b[-1]) and len(b) >= max(50, 5 * edit_distance(a, b))
    ]
    texts = embed_in_filler(list(itertools.chain(*pairs)))
    actual = collect_dicts(find_repeated_passages(corpus(spark, texts)))
    assert_sound_and_complete(texts, actual)
    assert len(pairs) > 100 and {row["doc_id"] for row in actual} == set(
        range(1, len(texts), 2)
    )


def test_recall_against_all_pairs_seed_alignment(spark):
    rng = random.Random(5)
    extender = Surroundings(50, 0.8)
    vocabulary = numbered("w", 3_000)
    weights = [1 / (n + 2) for n in range(3_000)]
    originals = [
        rng.choices(vocabulary, weights, k=rng.randrange(55, 130)) for _ in range(25)
    ]

    def make_excerpt_or_edited_copy() -> list[str]:
        words = rng.choice(originals)
        if rng.random() < 0.4:
            return words[rng.randrange(len(words) - 20) :][: rng.randrange(15, 48)]
        return apply_random_edits(rng, words, rng.randrange(len(words) // 6))

    texts = embed_in_filler([make_excerpt_or_edited_copy() for _ in range(250)])
    actual = collect_dicts(find_repeated_passages(corpus(spark, texts)))
    assert_sound_and_complete(texts, actual)
    spans = (
        (
            row["doc_id"],
            len(words_of(texts[row["doc_id"]][: row["start"]])),
            row["n_words"],
        )
        for row in actual
    )
    covered = {
        (doc_id, start + offset)
        for doc_id, start, size in spans
        for offset in range(size)
    }

    postings, expected = defaultdict(list), set()
    for doc_id, words in enumerate(map(words_of, texts)):
        seeds = [tuple(words[pos : pos + 4]) for pos in range(len(words) - 3)]
        for pos, seed in enumerate(seeds):
            alignments = (
                extender.passage_through(words, source, Anchor(pos, source_pos, 4))
                for source, source_pos in postings[seed]
            )
            if (doc_id, pos + 3) not in expected and (
                passage := next(filter(None, alignments), None)
            ):
                expected |= {
                    (doc_id, word_pos) for word_pos in range(passage.start, passage.end)
                }
        for pos, seed in enumerate(seeds):
            postings[seed].append((words, pos))
    recall = len(expected & covered) / len(expected)
    print(f"recall {recall:.3f} of {len(expected)} words")
    assert len(expected) > 5_000 and recall >= 0.9


def test_common_line_yields_one_anchor_per_repeating_document(spark):
    texts = embed_in_filler([numbered("line", 30)] * 3_000)
    anchors = find_anchors_and_long_seeds(
        distinct_texts(corpus(spark, texts)), Surroundings(50, 0.8)
    )
    assert anchors.groupBy("source", "length").count().collect() == [(0, 30, 2_999)]


def test_multilevel_seed_counting_runs_in_batches_to_limit_disk_usage(
    spark, monkeypatch
):
    texts = distinct_texts(
        corpus(
            spark, embed_in_filler([numbered(f"text{n % 25}", 60) for n in range(50)])
        )
    )
    extender = Surroundings(50, 0.8)
    original_totals = tally._totals
    batch_bytes = []
    expected = collect_dicts(find_anchors_and_long_seeds(texts, extender))

    def spy_totals(requests, levels, *args):
        if len(levels) == 2:
            batch_bytes.append(
                requests.selectExpr("sum(length(keys) + length(counts))").first()[0]
            )
        return original_totals(requests, levels, *args)

    monkeypatch.setattr(tally, "_totals", spy_totals)
    with_multilevel_counts = partial(with_corpus_counts, block_bytes=400, fan_in=16)
    monkeypatch.setattr("tickloom.llm.seeds.with_corpus_counts", with_multilevel_counts)
    assert canonicalize_rows(
        collect_dicts(find_anchors_and_long_seeds(texts, extender))
    ) == canonicalize_rows(expected)
    assert max(batch_bytes) < sum(batch_bytes) / 3


def test_detects_edited_passage_in_very_long_texts(spark):
    passage = numbered("word", 200)
    texts = [
        numbered("a", 40_000) + passage,
        numbered("b", 9_000) + replace_words(passage, [70]) + numbered("c", 30_000),
    ]
    [row] = collect_dicts(find_repeated_passages(corpus(spark, map(" ".join, texts))))
    assert (row["doc_id"], row["source_doc_id"], row["n_words"], row["edits"]) == (
        1,
        0,
        200,
        1,
    )


def test_frequent_and_repetitive_passages_do_not_cause_row_explosion(spark):
    rng = random.Random(2)
    blocks = [
        random_words(rng, 70),
        random_words(rng, 30),
        ["ha"] * 90,
        ["tick", "tock"] * 40,
        random_words(rng, 8),
    ]
    texts = [
        " ".join(apply_random_edits(rng, sum(rng.choices(blocks, k=3), []), n % 4))
        for n in range(150)
    ]
    actual = collect_dicts(find_repeated_passages(corpus(spark, texts)))
    assert_sound_and_complete(texts, actual)
    assert len(actual) < 4 * len(texts)


def test_job_detects_all_exact_repeats_in_sample_data(full_spark, data_dir):
    texts = run_sql("SELECT text FROM documents ORDER BY doc_id", data_dir)[
        "text"
    ].to_pylist()
    assert_sound_and_complete(
        texts, collect_dicts(jobs.repeated_passages(full_spark, data_dir))
    )


def test_only_null_id_duplicate_is_flagged_among_edge_case_rows(spark):
    size = len(edge_case_rows()[3]["text"])
    passages = find_repeated_passages(docs := edge_case_corpus(spark))
    assert list(map(tuple, passages.drop("text_hash").collect())) == [
        (None, 4, 0, size, 0, size, 80, 0, 1.0)
    ]
    expected = collect_dicts(docs)
    expected[8] |= {"text": "", "n_chars": 0}
    assert canonicalize_rows(
        collect_dicts(remove_passages(docs, passages))
    ) == canonicalize_rows(expected)
    assert remove_passages(docs.limit(0), passages.limit(0)).collect() == []
