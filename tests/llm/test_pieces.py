import hashlib
import itertools
import random
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.builders import collect_dicts, make_df
from tests.compare import run_sql
from tests.llm.texts import (
    corpus,
    edge_case_corpus,
    edge_case_rows,
    random_prose,
    canonicalize_rows,
)
from tickloom.llm import jobs, max_plus
from tickloom.llm.models import get_tokenizer_path
from tickloom.llm.piece_lattice import Lattice
from tickloom.llm.pieces import (
    DEFAULT_MODEL,
    decode_documents,
    encode_documents,
    load_model,
)


@pytest.fixture(scope="module")
def model():
    return load_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(DEFAULT_MODEL))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.text("aab  =-\n▁") | st.text("theinrgos ", max_size=200),
        min_size=1,
    )
)
def test_encode_and_decode_match_sentencepiece(model, library, texts):
    ids = model.encode(model.normalise(texts))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert model.decode(ids).to_pylist() == [
        library.decode(tokens) if tokens else "" for tokens in ids.to_pylist()
    ]


def test_decode_skips_nulls_and_control_tokens_and_replaces_invalid_bytes(
    model, library
):
    word_id = library.piece_to_id("▁the")
    byte_id = library.piece_to_id("<0xE2>")
    ids = pa.array(
        [[1, word_id, None, word_id, 2], None, [], [word_id, byte_id, 0]],
        pa.list_(pa.int32()),
    )
    assert model.decode(ids).to_pylist() == [
        "the the",
        "",
        "",
        library.decode([word_id, byte_id, 0]),
    ]


def test_unigram_lattice_finds_maximum_likelihood_segmentation():
    rng = random.Random(1)
    pieces = ["?", "a", "b", "ab", "ba", "aa", "bab", "abba"]
    scores = [-rng.uniform(1, 5) for _ in pieces]
    lattice = Lattice(
        {piece: n for n, piece in enumerate(pieces) if n},
        scores,
        unknown=0,
        merges=False,
    )

    @cache
    def best_score(text: str) -> float:
        return max(
            (
                best_score(text[len(p) :]) + score
                for p, score in zip(pieces, scores)
                if text.startswith(p)
            ),
            default=0,
        )

    texts = ["".join(rng.choices("ab", k=size)) for size in range(40)]
    ids, offsets, _ = lattice.segment(texts)
    for text, tokens in zip(texts, np.split(ids, offsets[1:-1])):
        assert "".join(pieces[n] for n in tokens) == text and sum(
            scores[n] for n in tokens
        ) == pytest.approx(best_score(text))


def test_multilevel_scan_finds_max_weight_path(spark):
    rng, chains = np.random.default_rng(2), {}
    for length in (1, 2, 3, 10, 23):
        widths = [1, *rng.integers(1, 5, length - 1), 1]
        chains[length] = [
            rng.normal(size=shape) for shape in itertools.pairwise(widths)
        ]
    rows = (
        {"key": key, "step": n, "matrix": m.tolist()}
        for key in chains
        for n, m in enumerate(chains[key])
    )
    states = collect_dicts(
        max_plus.scan(
            make_df(
                spark, f"key BIGINT, step BIGINT, matrix {max_plus.MATRIX_TYPE}", rows
            ),
            3,
        ),
        "step",
    )
    for key, matrices in chains.items():
        path = [(row["entry"], row["exit"]) for row in states if row["key"] == key]
        assert all(prev[1] == current[0] for prev, current in itertools.pairwise(path))
        max_weights = reduce(
            lambda weights, matrix: (weights[:, None] + matrix).max(axis=0),
            matrices,
            np.zeros(1),
        )
        assert sum(
            matrix[step] for matrix, step in zip(matrices, path, strict=True)
        ) == pytest.approx(max_weights[0])


def test_chunking_preserves_token_ids_with_cross_chunk_dependencies(
    spark, model, library
):
    rng = random.Random(3)
    texts = [
        random_prose(rng, 400),
        random_prose(rng, 200).replace(" ", ""),
        "".join(rng.choices("漢字語😀𠀀a \n", k=500)),
    ]
    texts += [
        prefix + unit * n
        for unit in ("a", " ", "=", "ab", "- ")
        for prefix, n in (("", 301), ("x", 450))
    ]
    texts += ["".join(rng.choices("theinrgos", k=size)) for size in range(60, 135, 3)]
    actual = collect_dicts(
        encode_documents(corpus(spark, texts), model, chunk_size=64, fan_in=8), "doc_id"
    )
    assert [row["ids"] for row in actual] == [library.encode(text) for text in texts]


def test_edge_case_rows_round_trip(spark, model):
    decoded = decode_documents(
        encode_documents(edge_case_corpus(spark), model, chunk_size=2_000), model
    )
    expected = [(row["doc_id"], row["text"] or "") for row in edge_case_rows()]
    assert canonicalize_rows(
        map(tuple, decoded.select("doc_id", "text").collect())
    ) == canonicalize_rows(expected)


def test_job_matches_sentencepiece_on_sample_data(full_spark, data_dir, library):
    texts = run_sql("SELECT text FROM documents ORDER BY doc_id", data_dir)[
        "text"
    ].to_pylist()
    actual = collect_dicts(jobs.sentence_pieces(full_spark, data_dir), "doc_id")
    assert [row["ids"] for row in actual] == [library.encode(text) for text in texts]
    assert [row["decoded_sha256"] for row in actual] == [
        hashlib.sha256(text.encode()).hexdigest() for text in texts
    ]
