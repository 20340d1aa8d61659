"""Each task compares two shards at a time, so shard size per word determines the executor memory required."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tickloom.llm import holders
from tickloom.llm.surroundings import NO_OWN_WORD, Surroundings

MATCH_CRITERIA = Surroundings(50, 0.8)
TEXTS, WORDS = 1_000, 1_000


@pytest.fixture(scope="module")
def sheet() -> pa.RecordBatch:
    """Build a shard of random synthetic texts. The last text is a copy of the first with every tenth word replaced."""
    words = np.random.default_rng(0).integers(5_000, size=(TEXTS, WORDS))
    words[-1] = np.where(np.arange(WORDS) % 10 == 9, 5_000, words[0])
    texts = [" ".join(map(str, text)) for text in words.tolist()]
    batch = pa.record_batch(
        {
            "key": range(TEXTS),
            "text": texts,
            "known": pa.nulls(TEXTS, pa.list_(pa.int64())),
        }
    )
    [shard] = holders._build_shards([batch], 2 * TEXTS * WORDS)
    return shard


def test_serialized_shard_uses_under_two_bytes_per_word(sheet):
    assert sheet.nbytes < 2 * TEXTS * WORDS


def test_shard_comparison_has_bounded_peak_memory(sheet):
    [row] = sheet.to_struct_array()
    tracemalloc.start()
    try:
        anchors = holders._find_anchors(
            holders._Shard(row, MATCH_CRITERIA, NO_OWN_WORD),
            holders._SeedIndex(row, MATCH_CRITERIA),
            MATCH_CRITERIA,
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sorted(zip(*anchors.to_pydict().values())) == [
        (TEXTS - 1, 0, pos, pos, 9) for pos in range(0, WORDS, 10)
    ]
    assert peak_bytes < 65 * TEXTS * WORDS
