import random
import string
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import collect_dicts
from tests.compare import assert_same_rows, run_sql
from tests.llm.texts import corpus, make_document, edge_case_corpus, canonicalize_rows
from tickloom.llm import jobs, line_dedup
from tickloom.llm.line_dedup import (
    LineDedupRule,
    drop_repeated_lines,
    build_keep_bitmaps,
    pack_bitmap,
    unpack_bitmap,
)

FOOTER = "Subscribe to our newsletter"
LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_line_dedup(texts: list[str], rule: LineDedupRule) -> list[str]:
    occurrences_by_key = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for position, line in enumerate(text.split("\n")):
            occurrences_by_key[
                line.strip(" \t\n\x0b\x0c\r").translate(LOWER_CASE)
            ].append((doc_id, position))
    dropped = set()
    for key, occurrences in occurrences_by_key.items():
        doc_ids = {doc_id for doc_id, _ in occurrences}
        if len(key) >= rule.min_chars and len(doc_ids) >= rule.min_documents:
            in_last_doc = [
                occurrence
                for occurrence in occurrences
                if occurrence[0] == max(doc_ids)
            ]
            dropped |= set(occurrences) - set(
                in_last_doc[:1] if rule.once else in_last_doc
            )
    doc_lines = (enumerate(text.split("\n")) for text in texts)
    return [
        "\n".join(line for pos, line in lines if (n, pos) not in dropped)
        for n, lines in enumerate(doc_lines)
    ]


@pytest.fixture
def finely_cut(spark):
    """Return a session with range partitions and Arrow batches so small that most hashes span several of them."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "23")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    return session


@settings(deadline=None, database=None)
@given(st.lists(st.booleans(), min_size=1))
def test_bitmaps_round_trip(flags):
    assert unpack_bitmap(pack_bitmap(np.array(flags)), len(flags)).tolist() == flags


@pytest.mark.parametrize(
    "rule",
    [LineDedupRule(), LineDedupRule(0, 1, once=True), LineDedupRule(5, 6, once=True)],
    ids=repr,
)
def test_dedup_matches_reference_across_partition_boundaries(finely_cut, rule):
    rng = random.Random(1)
    lines = ["", "short", *(f"A line that is number {n}" for n in range(150))]
    weights = [1 / (n + 1) for n in range(len(lines))]
    formats = (str, str, str.upper, " \t{}\r".format)
    texts = [
        "\n".join(
            rng.choice(formats)(line) for line in rng.choices(lines, weights, k=n % 9)
        )
        for n in range(160)
    ]
    actual = collect_dicts(
        drop_repeated_lines(corpus(finely_cut, texts), rule), "doc_id"
    )
    assert [row["text"] for row in actual] == reference_line_dedup(texts, rule) != texts


def test_min_chars_and_min_documents_thresholds(spark):
    cases = {
        "x" * 19: False,
        "é" * 19: False,
        " " + "y" * 19 + "\x0b": False,
        "é" * 20: True,
        " " + "z" * 19: True,
    }
    rare_line = "Only two documents have this"
    texts = [
        "\n".join([*cases, extra, extra]) for extra in (rare_line, rare_line, "É" * 20)
    ]
    bitmaps = collect_dicts(build_keep_bitmaps(corpus(spark, texts)), "doc_id")
    expected = [not is_dropped for is_dropped in cases.values()] + [True, True]
    assert [(row["doc_id"], row["n_lines"], row["n_dropped"]) for row in bitmaps] == [
        (0, 7, 2),
        (1, 7, 2),
    ]
    assert [unpack_bitmap(row["keep"], 7).tolist() for row in bitmaps] == [expected] * 2


def test_hot_key_is_spread_across_partitions_with_few_undecided_rows(
    spark, monkeypatch
):
    stored_dfs, store = [], line_dedup.store
    monkeypatch.setattr(
        line_dedup, "store", lambda df: stored_dfs.append(store(df)) or stored_dfs[-1]
    )
    docs = spark.range(30_000).selectExpr("id AS doc_id", f"'{FOOTER}' AS text")
    assert build_keep_bitmaps(docs).selectExpr("count(*)", "max(doc_id)").first() == (
        29_999,
        29_998,
    )
    partition_counts = stored_dfs[1].groupBy("_metadata.file_name").count().collect()
    assert (
        len(partition_counts) == 3
        and max(row["count"] for row in partition_counts) < 15_000
    )
    assert stored_dfs[1].filter("undecided").count() == 9


def test_bitmap_is_compact_for_long_document(spark):
    texts = ["\n".join([FOOTER] * 60_000 + ["own"] * 60_000), FOOTER, FOOTER]
    row, _ = collect_dicts(build_keep_bitmaps(corpus(spark, texts)), "doc_id")
    assert (row["n_lines"], row["n_dropped"]) == (120_000, 60_000) and len(
        row["keep"]
    ) < 100


def test_handles_edge_case_rows(spark):
    rare_line = "Only a repeated row and one more have this"
    cases = [
        (make_document(None, f"{FOOTER}\nno id"), "no id"),
        (make_document(-3, FOOTER, None, None), ""),
        *[(make_document(20, f"{rare_line}\n{FOOTER}\n"), f"{rare_line}\n")] * 3,
        *[
            (
                make_document(21, f"{FOOTER}\n{rare_line}\n{FOOTER}"),
                f"{FOOTER}\n{rare_line}\n{FOOTER}",
            )
        ]
        * 2,
    ]

    def with_edge_cases(rows):
        return edge_case_corpus(spark).unionByName(
            corpus(spark, rows), allowMissingColumns=True
        )

    expected = with_edge_cases(
        {**row, "text": text, "n_chars": len(text)} for row, text in cases
    )
    assert canonicalize_rows(
        collect_dicts(drop_repeated_lines(with_edge_cases(row for row, _ in cases)))
    ) == canonicalize_rows(collect_dicts(expected))


def test_max_doc_id_ties_are_broken_by_text_hash(spark):
    docs = corpus(spark, (make_document(1, f"{FOOTER}\n{n}") for n in range(3)))
    expected = docs.selectExpr("max_by(text, xxhash64(text))").first()[0]
    assert [
        row["text"]
        for row in collect_dicts(drop_repeated_lines(docs))
        if FOOTER in row["text"]
    ] == [expected]


def test_job_matches_reference_sql(full_spark, data_dir):
    expected = run_sql(jobs.REPEATED_LINES_SQL, data_dir)
    assert sum(expected["n_dropped"].to_pylist()) > 100
    assert_same_rows(jobs.repeated_lines(full_spark, data_dir).toArrow(), expected)
