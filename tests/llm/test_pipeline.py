"""End-to-end tests for the corpus pipeline, and empty-input tests for every job."""

import random
from functools import partial

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.builders import collect_dicts
from tests.llm.texts import (
    corpus,
    make_document,
    edge_case_corpus,
    random_prose,
    canonicalize_rows,
)
from tests.llm.vectors import make_embeddings_df
from tickloom.llm.jobs import JOBS
from tickloom.llm.models import get_tokenizer_path
from tickloom.session import store


def test_each_stage_output_propagates_downstream(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = {
        n: random_prose(rng, rng.randrange(200, 400)) for n in range(100, 170)
    }
    # The password is a dummy test value.
    dirty_texts = {
        200: " ".join(f"{word}###" for word in random_prose(rng, 200).split()),
        201: clean_texts[100],
        202: clean_texts[101] + " One more sentence.",
        203: random_prose(rng, 200) + " password=q7Rk2mZp9x",
    }
    extra_docs = corpus(
        spark, (make_document(*item) for item in (clean_texts | dirty_texts).items())
    )
    docs = edge_case_corpus(spark).unionByName(extra_docs, allowMissingColumns=True)
    expected_ids = [row["doc_id"] for row in collect_dicts(docs)]
    columns = docs.columns
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    dropped_by_stage = {
        "quality_rules": [1, 2, 3, 6, None, 8, 200],
        "exact_dedup": [5, None, 100],
        "near_dedup": [202],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, str(tmp_path)))
        for doc_id in dropped_by_stage.get(name, []):
            expected_ids.remove(doc_id)
        assert docs.columns == columns and canonicalize_rows(
            row["doc_id"] for row in collect_dicts(docs)
        ) == canonicalize_rows(expected_ids)

    segments = collect_dicts(corpus_pipeline.STAGES[-1][1](spark, docs, ""), "start")
    assert {segment["doc_id"] for segment in segments} == set(expected_ids)
    token_ids = np.frombuffer(
        b"".join(
            segment["token_ids"] for segment in segments if segment["doc_id"] == 203
        ),
        "<u4",
    )
    text = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json")).decode(
        token_ids[:-1].tolist()
    )
    assert text == dirty_texts[203].replace("q7Rk2mZp9x", "<SECRET>")


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    corpus(spark, ["a", "b", "c"]).write.parquet(str(tmp_path / "documents.parquet"))
    started_stages = []

    def run_with_filters(**conditions: str):
        def filter_stage(name, _, docs, sf_dir):
            started_stages.append(name)
            return docs.filter(conditions[name])

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, partial(filter_stage, name)) for name in conditions],
        )
        return corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "progress"))

    with pytest.raises(Exception, match="stopped while writing"):
        run_with_filters(
            first="doc_id > 0",
            second="IF(doc_id = 2, raise_error('stopped while writing'), true)",
        )
    assert [
        row["text"]
        for row in collect_dicts(
            run_with_filters(first="doc_id > 0", second="doc_id < 2")
        )
    ] == ["b"]
    assert started_stages == ["first", "second", "second"]


@pytest.mark.parametrize("job", [corpus_pipeline.run, *JOBS.values()])
def test_empty_input_returns_empty_result(spark, tmp_path, job):
    corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    make_embeddings_df(spark, []).write.parquet(str(tmp_path / "embeddings.parquet"))
    result = job(spark, str(tmp_path))
    id_column = {"hard_negatives": "anchor_id", "whitened_embeddings": "vec_id"}.get(
        job.__name__, "doc_id"
    )
    assert id_column in result.columns and result.collect() == []
