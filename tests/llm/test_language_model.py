import math
import random
import string
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import collect_dicts
from tests.llm.texts import (
    corpus,
    make_document,
    edge_case_corpus,
    edge_case_rows,
    words_of,
)
from tickloom.llm import jobs
from tickloom.llm.automaton import BackoffAutomaton, NGrams, Smoothing
from tickloom.llm.language_model import score_documents

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_scores(rows: list[dict], order: int) -> list[tuple]:
    held_out = [
        row["doc_id"] is None or zlib.crc32(str(row["doc_id"]).encode()) % 10 == 0
        for row in rows
    ]
    padded = [
        ["", *words_of((row["text"] or "").translate(_LOWER)), ""] for row in rows
    ]
    doc_grams = [
        [tuple(words[max(n + 1 - order, 0) : n + 1]) for n in range(1, len(words))]
        for words in padded
    ]
    train_grams = [
        gram[n:]
        for grams, is_held_out in zip(doc_grams, held_out)
        if not is_held_out
        for gram in grams
        for n in range(len(gram))
    ]
    counts = Counter(train_grams)
    context_counts = Counter(gram[:-1] for gram in train_grams)
    num_tokens = context_counts[()]
    vocab_size = sum(len(gram) == 1 for gram in counts)

    def probability(gram: tuple) -> float:
        if len(gram) == 1:
            return (counts[gram] + 0.1) / (num_tokens + 0.1 * (vocab_size + 1))
        prior = 8 * max(context_counts[gram[:-1]], 1) ** 0.75
        return (counts[gram] + prior * probability(gram[1:])) / (
            context_counts[gram[:-1]] + prior
        )

    def compute_scores(grams: list[tuple]) -> tuple:
        base_score, score = (
            sum(math.log10(probability(gram[start:])) for gram in grams)
            for start in (-1, 0)
        )
        return (
            len(grams),
            sum(counts[gram[-1:]] > 0 for gram in grams),
            num_tokens,
            base_score,
            score,
        )

    return [
        (row["doc_id"], is_held_out, *compute_scores(grams))
        for row, is_held_out, grams in zip(rows, held_out, doc_grams)
    ]


def assert_same_scores(scores_df, expected: list[tuple]) -> None:
    actual, expected = (
        sorted(rows, key=lambda row: repr(row[:3]))
        for rows in (scores_df.collect(), expected)
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert np.allclose(
        [row[5:7] for row in actual], [row[5:] for row in expected], rtol=1e-10
    )


@pytest.mark.parametrize(("order", "block_bytes"), [(1, 10**6), (3, 3_000), (5, 10**6)])
def test_automaton_scores_match_recursive_formula(spark, order, block_bytes):
    rng = random.Random(1)
    phrases = ["the cat sat", "The dog", "on the mat", "É é", "sat", "\n", "the the"]
    doc_parts = [
        [*rng.choices(phrases, k=rng.choice([0, 1, 5, 150])), *[f"rare{n}"] * (n % 2)]
        for n in range(80)
    ]
    rows = [
        make_document(n, " ".join(rng.sample(parts, len(parts))))
        for n, parts in enumerate(doc_parts)
    ]
    scores_df = score_documents(
        corpus(spark, rows), order=order, block_bytes=block_bytes
    )
    assert_same_scores(scores_df, reference_scores(rows, order))


def test_transition_probabilities_sum_to_one_for_each_state():
    bigrams = NGrams(
        *np.array([[2, 1, 0, 1], [1, 1, 1, 1], [2, 2, 1, 2], [2, 0, 2, 0]]).T
    )
    model = BackoffAutomaton(np.array([2, 3, 2, 0]), [bigrams], (7, 3), Smoothing())
    for state in range(4):
        next_states, scores = model.step(np.full(4, state), np.arange(4))
        assert next_states.tolist() == [1, 2, 3, 0] and (
            10**scores
        ).sum() == pytest.approx(1)


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    rng = random.Random(2)
    walks = [
        [f"w{step % 40}" for step in np.cumsum(rng.choices([1, 2], k=60))]
        for _ in range(100)
    ]
    docs = corpus(spark, map(" ".join, [*walks, rng.sample(walks[-1], 60)]))
    original, shuffled = collect_dicts(
        score_documents(docs, F.col("doc_id") >= 99).filter("held_out"), "doc_id"
    )
    assert (
        original["score"]
        > original["base_score"]
        == pytest.approx(shuffled["base_score"])
    )
    assert shuffled["score"] < shuffled["base_score"]


def test_job_matches_reference_scores_on_sample_data(full_spark, data_dir):
    rows = collect_dicts(full_spark.read.parquet(f"{data_dir}/documents.parquet"))
    assert_same_scores(
        jobs.language_model_scores(full_spark, data_dir), reference_scores(rows, 3)
    )


def test_scores_edge_cases_with_and_without_training_data(spark):
    assert_same_scores(
        score_documents(edge_case_corpus(spark)), reference_scores(edge_case_rows(), 3)
    )
    untrained = (
        score_documents(edge_case_corpus(spark), F.lit(True))
        .select("n_known", "base_score", "score")
        .collect()
    )
    assert set(map(tuple, untrained)) == {(0, 0.0, 0.0)}
