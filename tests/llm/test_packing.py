import itertools
import math
import random
import zlib
from collections import Counter
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import collect_dicts
from tests.compare import run_sql
from tests.llm.texts import (
    corpus,
    make_document,
    edge_case_corpus,
    edge_case_rows,
    random_prose,
    random_words,
    canonicalize_rows,
)
from tickloom.llm import jobs
from tickloom.llm.bm25 import InvertedIndex, TermCounts, compute_corpus_statistics
from tickloom.llm.byte_bpe import TokenizerFile
from tickloom.llm.models import get_tokenizer_path
from tickloom.llm.packing import assemble_sequences, pack_documents

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n\n",
    "'ll",
    " a",
    "\u00a0",
    "\x85",
    "\x1c",
    "<|endoftext|>",
    " 12",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module")
def quick_tokenizer():
    return TokenizerFile.read(get_tokenizer_path("byte_bpe_50k.json"))


def group_and_check_sequences(pieces: list[dict], window: int) -> list[list[dict]]:
    """Group pieces by sequence and assert that each sequence is contiguous and fits the context window."""
    sorted_pieces = sorted(pieces, key=itemgetter("sequence_id", "offset"))
    sequences = [
        list(group)
        for _, group in itertools.groupby(sorted_pieces, itemgetter("sequence_id"))
    ]
    for sequence in sequences:
        ends = list(itertools.accumulate(piece["length"] for piece in sequence))
        assert [piece["offset"] for piece in sequence] == [0, *ends[:-1]] and ends[
            -1
        ] <= window
    return sequences


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text() | st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_fast_tokenizer_matches_hugging_face(quick_tokenizer, ids_of, texts):
    assert quick_tokenizer.ranks
    assert quick_tokenizer.encode_all(pa.array(texts)).to_pylist() == [
        ids_of(text)[:-1] for text in texts
    ]


def test_job_packs_every_token_exactly_once(full_spark, data_dir, ids_of):
    pieces = collect_dicts(jobs.packed_pieces(full_spark, data_dir), "doc_id", "start")
    expected = {
        row["doc_id"]: ids_of(row["text"])
        for row in run_sql("FROM documents", data_dir).to_pylist()
    }
    packed_counts = Counter()
    for piece in pieces:
        ids = expected[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(ids[piece["start"] :][: piece["length"]], "<u4")
        )
        packed_counts[piece["doc_id"]] += piece["length"]
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert packed_counts.total() > 0.995 * 1024 * len(
        group_and_check_sequences(pieces, 1024)
    )


def test_bm25_scores_use_global_corpus_statistics(spark):
    rng = random.Random(1)
    doc_words = [
        rng.choices(
            "red green blue cyan pink grey".split(), [9, 5, 3, 2, 1, 1], k=n % 9
        )
        for n in range(8, 48)
    ]
    texts = [", ".join(words).title() for words in doc_words]
    index = InvertedIndex(
        TermCounts.of(pa.array(texts[:15])),
        compute_corpus_statistics(corpus(spark, texts)),
    )

    def score(words: list[str], term: str) -> float:
        doc_freq = sum(term in other for other in doc_words)
        tf = words.count(term)
        length_norm = 1.2 * (
            0.25 + 0.75 * len(words) * len(doc_words) / sum(map(len, doc_words))
        )
        return (
            math.log(1 + (len(doc_words) - doc_freq + 0.5) / (doc_freq + 0.5))
            * tf
            * 2.2
            / (tf + length_norm)
        )

    expected = [
        sum(score(words, term) for term in set(doc_words[0]))
        for words in doc_words[1:15]
    ]
    assert index.scores(0)[1:].tolist() == pytest.approx(expected, rel=1e-4)


def test_shard_packing_matches_greedy_search_over_all_terms(spark):
    rng = random.Random(4)
    bags = [Counter(random_words(rng, rng.randrange(5, 90))) for _ in range(150)]
    doc_freqs = Counter(term for bag in bags for term in bag)
    avg_length = np.mean([bag.total() for bag in bags])

    def score(seed: int, other: int) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * bags[other].total() / avg_length)
        shared = (
            (doc_freqs[term], tf)
            for term, tf in bags[other].items()
            if term in bags[seed]
        )
        return sum(
            math.log(151 / (doc_freq + 0.5)) * tf * 2.2 / (tf + length_norm)
            for doc_freq, tf in shared
        )

    pieces = collect_dicts(
        pack_documents(
            corpus(spark, (" ".join(bag.elements()) for bag in bags)),
            shard_bytes=12_000,
        )
    )
    shard_by_doc = {piece["doc_id"]: piece["sequence_id"] >> 32 for piece in pieces}
    assert len(set(shard_by_doc.values())) > 3
    for seed, *neighbours in group_and_check_sequences(pieces, 1024):
        shard_by_doc.pop(seed["doc_id"], None)
        unused = sorted(
            doc_id
            for doc_id, shard in shard_by_doc.items()
            if shard == seed["sequence_id"] >> 32
        )
        top_k = sorted(unused, key=lambda other: -score(seed["doc_id"], other))[
            : len(neighbours)
        ]
        assert [piece["doc_id"] for piece in neighbours] == top_k
        shard_by_doc = {
            doc_id: shard
            for doc_id, shard in shard_by_doc.items()
            if doc_id not in top_k
        }
    assert not shard_by_doc


def test_fast_tokenizer_matches_hugging_face_on_oversized_word(quick_tokenizer, ids_of):
    text = f"before {'ab1' * 170_000} after"
    assert quick_tokenizer.encode_all(pa.array([text])).to_pylist() == [
        ids_of(text)[:-1]
    ]


def pack_topic_corpus(spark, **options) -> list[list[dict]]:
    """Pack 400 generated documents, each on topic `doc_id % 20`, and return their pieces grouped by sequence."""
    rng = random.Random(2)
    topics = [
        [f"{word}{topic}" for word in random_words(rng, 8)] for topic in range(20)
    ]
    texts = [
        " ".join(rng.choices([*topics[n % 20], "the", "of"], k=20)) for n in range(400)
    ]
    return group_and_check_sequences(
        collect_dicts(pack_documents(corpus(spark, texts), window=256, **options)), 256
    )


def test_seed_is_packed_with_same_topic_neighbours_until_exhausted(spark):
    unused = set(range(400))
    for seed, *neighbours in pack_topic_corpus(spark):
        unused.discard(seed["doc_id"])
        for piece in neighbours:
            same_topic = {
                doc_id for doc_id in unused if doc_id % 20 == seed["doc_id"] % 20
            }
            assert piece["doc_id"] in (same_topic or unused)
            unused.remove(piece["doc_id"])
        scores = [piece["seed_score"] for piece in neighbours]
        assert seed["seed_score"] is None and scores == sorted(scores, reverse=True)
    assert not unused


def test_key_terms_colocate_topics_with_many_small_shards(spark):
    sequences = pack_topic_corpus(spark, shard_bytes=12_000)
    assert len({sequence[0]["sequence_id"] >> 32 for sequence in sequences}) > 4
    assert (
        np.mean(
            [
                (a["doc_id"] - b["doc_id"]) % 20 == 0
                for s in sequences
                for a, b in itertools.pairwise(s)
            ]
        )
        > 0.6
    )


@pytest.mark.parametrize(
    "doc_ids", [range(300), [0] * 300, [None] * 300], ids=["own ids", "one id", "no id"]
)
def test_duplicate_documents_do_not_skew_shards(spark, doc_ids):
    rng = random.Random(3)
    duplicate_text = random_prose(rng, 30)
    texts = [make_document(doc_id, duplicate_text) for doc_id in doc_ids] + [
        random_prose(rng, 30) for _ in range(600)
    ]
    pieces = collect_dicts(
        pack_documents(corpus(spark, texts), shard_bytes=10_000).filter("start = 0")
    )
    assert (
        len(pieces) == 900
        and max(Counter(piece["sequence_id"] >> 32 for piece in pieces).values()) < 100
    )


def test_edge_case_rows_are_fully_packed_into_padded_sequences(spark, ids_of):
    packed = pack_documents(edge_case_corpus(spark), window=100)
    sequences = collect_dicts(
        assemble_sequences(packed, window=100, pad_id=70_000), "sequence_id"
    )
    assert {len(row["token_ids"]) for row in sequences} == {400}
    token_stream = iter(
        np.frombuffer(b"".join(row["token_ids"] for row in sequences), "<u4").tolist()
    )
    first_pieces = collect_dicts(packed.filter("start = 0"), "sequence_id", "offset")
    actual = [
        (piece["doc_id"], list(itertools.islice(token_stream, piece["doc_tokens"])))
        for piece in first_pieces
    ]
    assert canonicalize_rows(actual) == canonicalize_rows(
        (row["doc_id"], ids_of(row["text"])) for row in edge_case_rows()
    )
    assert set(token_stream) == {70_000}
