import hashlib
import random

import pytest

from tests.builders import collect_dicts
from tests.compare import assert_same_rows, run_sql
from tests.llm.texts import (
    corpus,
    edge_case_corpus,
    edge_case_rows,
    random_prose,
    canonicalize_rows,
)
from tickloom.llm import jobs
from tickloom.llm.exact_dedup import chunked, drop_exact_duplicates, exact_duplicates


def test_job_matches_reference_sql(full_spark, data_dir):
    result = jobs.exact_duplicates(full_spark, data_dir)
    assert_same_rows(result.toArrow(), run_sql(jobs.EXACT_DUPLICATES_SQL, data_dir))


def test_chunking_is_lossless_and_stable_under_edits(spark):
    text = random_prose(random.Random(1), 8_000)
    texts = [text, "Put in front. " + text, "", "a.\n" * 5_000, "😀" * 70_000]
    chunks = [
        row["chunks"] for row in collect_dicts(chunked(corpus(spark, texts)), "doc_id")
    ]
    assert ["".join(doc_chunks) for doc_chunks in chunks] == texts
    assert len(chunks[0]) > 20 and len(set(chunks[1]) - set(chunks[0])) <= 2
    assert max(len(chunk) for doc_chunks in chunks for chunk in doc_chunks) <= 64 * 512


@pytest.mark.parametrize("digest_bits", [64, 1])
def test_duplicate_groups_are_exact_despite_hash_collisions(spark, digest_bits):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(["One.", "Two.", "one.", " ", "é\n"], k=rng.randrange(4)))
        for _ in range(150)
    ]
    actual = collect_dicts(
        exact_duplicates(corpus(spark, texts), 1, digest_bits).drop("text_hash"),
        "doc_id",
    )
    keep_ids = {text: doc_id for doc_id, text in enumerate(texts)}
    assert [tuple(row.values()) for row in actual] == [
        (
            n,
            keep_ids[text],
            texts.count(text),
            n == keep_ids[text],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for n, text in enumerate(texts)
    ]


def test_keeps_one_row_per_text_on_edge_cases(spark):
    docs = edge_case_corpus(spark)
    actual = [
        tuple(row)
        for row in exact_duplicates(docs)
        .select("doc_id", "keep_id", "group_size", "kept")
        .collect()
    ]
    singletons = [(doc_id, doc_id, 1, True) for doc_id in (3, 6, 6, None, -7, 8)]
    pairs = [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (None, 4, 2, False),
        (4, 4, 2, True),
        (5, 5, 2, False),
        (5, 5, 2, True),
    ]
    assert canonicalize_rows(actual) == canonicalize_rows(singletons + pairs)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row["text"] for row in collect_dicts(deduped_df)) == sorted(
        {row["text"] or "" for row in edge_case_rows()}
    )
