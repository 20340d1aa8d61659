"""Tests for the helpers shared by the corpus operators."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import collect_dicts, make_df
from tests.llm.texts import (
    corpus,
    edge_case_corpus,
    edge_case_rows,
    random_words,
    canonicalize_rows,
    words_of,
)
from tickloom.llm import components
from tickloom.llm.components import connected_components
from tickloom.llm.corpus import (
    MAX_BROADCAST_BYTES,
    keyed_documents,
    explode_copies,
    text_rows,
    drop_rejected_rows,
)
from tickloom.llm.tally import with_corpus_counts
from tickloom.llm.words import Words, iter_balanced_slices
from tickloom.operators.relational import skew_join


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("ab é\n\t\x0b\x1c\u00a0\x00") | st.text("ab", min_size=30), min_size=2
    )
)
def test_words_codes_and_hashes_match_regex_tokenizer(texts):
    words = Words.of(pa.array(texts)[1:])
    expected = [word for text in texts[1:] for word in words_of(text)]
    assert [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(words_of(text)) for text in texts[1:]]
    for word_ids in (words.codes(), words.hashes()):
        assert (
            len(set(zip(expected, word_ids)))
            == len(set(expected))
            == len(set(word_ids))
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 30)), st.integers(1, 40))
def test_balanced_slices_cover_input_within_size_limit(sizes, limit):
    parts = [
        sizes[part] for part in iter_balanced_slices(np.array(sizes, np.int64), limit)
    ]
    assert sum(parts, []) == sizes
    assert all(part and sum(part) <= limit + max(part) for part in parts)


@pytest.mark.parametrize(
    ("block_bytes", "fan_in"), [(10**6, 1024), (300, 1024), (300, 4)]
)
def test_corpus_counts_are_independent_of_block_size_and_fan_in(
    spark, block_bytes, fan_in
):
    rng = random.Random(1)
    texts = [
        " ".join(["the", *random_words(rng, rng.randrange(20))]) for _ in range(100)
    ] + [""] * 30

    def count_words(block):
        return np.unique(Words.of(block["text"]).hashes(), return_counts=True)

    def attach_totals(block, totals):
        word_indices = np.unique(Words.of(block["text"]).hashes(), return_inverse=True)[
            1
        ]
        words = pa.array(" ".join(block["text"].to_pylist()).split(), pa.string())
        return pa.table({"word": words, "total": totals(0)[word_indices]})

    df = corpus(spark, texts).select("text")
    schema = "word STRING, total BIGINT"
    actual = with_corpus_counts(
        df,
        12_000,
        [count_words],
        attach_totals,
        schema,
        block_bytes=block_bytes,
        fan_in=fan_in,
    )
    expected = Counter(" ".join(texts).split())
    assert Counter(map(tuple, actual.collect())) == {
        item: item[1] for item in expected.items()
    }


@pytest.mark.parametrize("links", [0, 3])
def test_connected_components_does_not_coalesce_small_inputs(spark, monkeypatch, links):
    edges_df = spark.range(links).selectExpr("2 * id AS a", "2 * id + 1 AS b")
    monkeypatch.setattr(
        type(edges_df), "coalesce", lambda *_: pytest.fail("the links were gathered")
    )
    sizes = Counter(
        row["component"] for row in connected_components(edges_df).collect()
    )
    assert list(sizes.values()) == [2] * links


def test_connected_components_on_long_path_star_and_pairs(spark):
    nodes = random.Random(2).sample(range(-500, 500), 130)
    groups = [
        nodes[:60],
        nodes[60:120],
        *(nodes[n : n + 2] for n in range(120, 130, 2)),
    ]
    edges = [
        *zip(groups[0], groups[0][1:]),
        *((groups[1][0], leaf) for leaf in groups[1][1:]),
        *groups[2:],
    ]
    edges_df = make_df(
        spark, "a BIGINT, b BIGINT", ({"a": a, "b": b} for a, b in edges)
    )
    actual = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.collect_list("node"))
        .collect()
    )
    assert sorted(sorted(members) for _, members in actual) == sorted(
        map(sorted, groups)
    )
    assert all(component in members for component, members in actual)


def test_stars_sharing_a_leaf_merge_in_two_recursion_levels(spark, monkeypatch):
    edges_df = spark.range(10, 5_000).selectExpr(
        "id % 10 AS a", "explode(array(id, 5000L)) AS b"
    )
    depths = []
    monkeypatch.setattr(
        components,
        "connected_components",
        lambda *args: depths.append(args[1]) or connected_components(*args),
    )
    assert connected_components(edges_df).groupBy("component").count().collect() == [
        (0, 5_001)
    ] and depths == [1]


def test_skew_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    skewed_df = session.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    joined_df = skew_join(
        skewed_df,
        session.range(20_000).selectExpr("id AS key", "-id AS value"),
        ["key"],
        "left",
    )
    counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count_if(F.expr("value = -key")))
        .collect()
    )
    assert (sum(row[1] for row in counts), sum(row[2] for row in counts)) == (
        30_000,
        23_333,
    )
    assert max(row[1] for row in counts) < 4_000


def test_each_distinct_row_gets_a_unique_key(spark):
    keyed_rows = collect_dicts(keyed_documents(edge_case_corpus(spark)))
    expected = Counter((row["doc_id"], row["text"] or "") for row in edge_case_rows())
    assert {
        (row["doc_id"], row["text"]): row["copies"] for row in keyed_rows
    } == expected
    assert (
        len({row["key"] for row in keyed_rows} - {None})
        == len(keyed_rows)
        == len(expected)
    )


@pytest.mark.parametrize(
    ("limit", "join"),
    [(MAX_BROADCAST_BYTES, "BroadcastHashJoin"), (0, "SortMergeJoin")],
)
def test_rejected_rows_are_broadcast_only_within_size_limit(
    spark, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr("tickloom.llm.corpus.MAX_BROADCAST_BYTES", limit)
    docs = edge_case_corpus(spark)
    filtered_df = drop_rejected_rows(docs, text_rows(docs).filter("length(text) < 100"))
    filtered_df.explain()
    assert join in capsys.readouterr().out and filtered_df.columns == docs.columns
    expected = [
        row["doc_id"] for row in edge_case_rows() if len(row["text"] or "") >= 100
    ]
    assert canonicalize_rows(
        row["doc_id"] for row in collect_dicts(filtered_df)
    ) == canonicalize_rows(expected)


def test_explode_copies_numbers_copies_uniquely_across_partitions(spark):
    df = make_df(
        spark,
        "doc_id BIGINT, copies BIGINT",
        [{"doc_id": 1, "copies": 500_001}, {"doc_id": 2, "copies": 1}],
    )
    exploded_df = explode_copies(df, df)
    stats_df = exploded_df.groupBy("doc_id").agg(
        F.count("*"), F.count_distinct("copy"), F.min("copy"), F.max("copy")
    )
    assert sorted(map(tuple, stats_df.collect())) == [
        (1, 500_001, 500_001, 1, 500_001),
        (2, 1, 1, 1, 1),
    ]
    assert (
        max(
            row["count"]
            for row in exploded_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 300_000
    )
