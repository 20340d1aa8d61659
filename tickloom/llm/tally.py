"""Compute corpus-wide key counts and join them back to each block of documents.

Shingle frequencies, n-gram counts and shared seeds all reduce to this aggregation, with roughly one key per word. One
row per key would be many times larger than the corpus, so each block pre-aggregates its keys and shuffles them as a
few rows of sorted, compressed key ranges. Responses hold only counts, in request order, and the texts stay compressed.

A task receives data from at most about ``fan_in`` others. With more blocks than that, ranges are aggregated and split
over several levels, which keeps many keys in each row and avoids skew even when a key occurs in every block.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.words import BATCH_BYTES, sizes_to_offsets, rebatch_by_bytes
from tickloom.operators.relational import union_all
from tickloom.session import get_shuffle_partitions, store

# Distinct, uniformly distributed unsigned 64-bit keys in ascending order, and a count for each.
KeyCounts = tuple[np.ndarray, np.ndarray]
# Maps a counter index to the corpus-wide count of each key that the counter produced for a block.
TotalsLookup = Callable[[int], np.ndarray]

_REQUEST_SCHEMA = pa.schema(
    {
        "sender": pa.int64(),
        "prefix": pa.int64(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)
_REQUEST_DDL = "sender BIGINT, prefix BIGINT, keys BINARY, counts BINARY"
_RESPONSE_DDL = "sender BIGINT, prefix BIGINT, counts BINARY"


@dataclass(frozen=True)
class Combiner:
    """Defines how counts are aggregated per key. A count is a scalar or an array of the given ``shape``.

    ``merge`` receives the key index of each count, followed by the counts. ``reply`` receives the corpus-wide totals
    and the block's local counts, and may omit information that the block already has.
    """

    merge: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.bincount
    reply: Callable[[np.ndarray, np.ndarray], np.ndarray] = (
        lambda totals, local_counts: totals
    )
    shape: tuple[int, ...] = ()


def _pack(values: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress integers one byte plane at a time, so that mostly zero planes take almost no space."""
    planes = np.ascontiguousarray(
        values.astype("<u8").view(np.uint8).reshape(len(values), -1).T
    )
    stream = compressor.compressobj(size=planes.size)
    blocks = (
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    )
    return b"".join(blocks) + stream.flush()


def _unpack(column: pa.ChunkedArray, shape: tuple[int, ...] = ()) -> list[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    buffers = (
        np.frombuffer(decompressor.decompress(packed), np.uint8)
        for packed in column.to_pylist()
    )
    byte_matrices = (
        np.ascontiguousarray(buffer.reshape(8 * math.prod(shape), -1).T)
        for buffer in buffers
    )
    return [matrix.view("<i8").reshape(-1, *shape) for matrix in byte_matrices]


def _build_requests(
    sender: int,
    key_counts: KeyCounts,
    prefix_bits: int,
    pass_index: int = 0,
    num_passes: int = 1,
) -> pa.RecordBatch:
    """Build one request row for each key prefix assigned to pass ``pass_index``."""
    keys, counts = key_counts
    compressor = zstandard.ZstdCompressor(level=1)
    prefixes, starts = np.unique(keys >> np.uint64(64 - prefix_bits), return_index=True)
    in_pass = prefixes % num_passes == pass_index
    prefixes = prefixes[in_pass]
    parts = list(itertools.compress(map(slice, starts, [*starts[1:], None]), in_pass))
    key_deltas = [
        _pack(np.diff(keys[part], prepend=np.uint64(0)), compressor) for part in parts
    ]
    columns = [[sender] * len(parts), prefixes.tolist(), key_deltas]
    return pa.record_batch(
        [*columns, [_pack(counts[part], compressor) for part in parts]], _REQUEST_SCHEMA
    )


def _merge(
    asked: pa.Table, how: Combiner
) -> tuple[KeyCounts, list[np.ndarray], list[np.ndarray]]:
    """Aggregate requests by key. Return the result, each request's key indices into it, and each request's counts."""
    keys = [np.cumsum(deltas.view(np.uint64)) for deltas in _unpack(asked["keys"])]
    unique_keys, indices = np.unique(np.concatenate(keys), return_inverse=True)
    local_counts = _unpack(asked["counts"], how.shape)
    counts = how.merge(indices, np.concatenate(local_counts)).astype(
        np.int64, copy=False
    )
    return (
        (unique_keys, counts),
        np.split(indices, sizes_to_offsets([len(part) for part in keys])[1:-1]),
        local_counts,
    )


def _assemble_responses(responses: pa.Table, how: Combiner) -> np.ndarray:
    """Concatenate the per-range responses into one array of counts in key order."""
    parts = _unpack(responses.sort_by("prefix")["counts"], how.shape)
    return np.concatenate([np.zeros((0, *how.shape), np.int64), *parts])


def _build_responses(
    asked: pa.Table, relayed: pa.Table | None, how: Combiner
) -> pa.Table:
    """Build responses from the requests' merged counts, or from the next level's ``relayed`` totals if given."""
    (_, counts), indices, local_counts = _merge(asked, how)
    totals = counts if relayed is None else _assemble_responses(relayed, how)
    compressor = zstandard.ZstdCompressor(level=1)
    packed = [
        _pack(how.reply(totals.take(idx, axis=0), local), compressor)
        for idx, local in zip(indices, local_counts)
    ]
    return asked.select(["sender", "prefix"]).append_column(
        "counts", pa.array(packed, pa.binary())
    )


def _totals(
    asked: DataFrame, levels: Sequence[int], tasks: int, how: Combiner
) -> DataFrame:
    """Compute totals for requests with ``levels[0]``-bit prefixes, recursing through the remaining, finer levels."""
    if len(levels) == 1:
        by_prefix = asked.repartition(tasks, "prefix").groupBy("prefix")
        return by_prefix.applyInArrow(
            lambda requests: _build_responses(requests, None, how), _RESPONSE_DDL
        )

    def relay_requests(key: tuple[pa.Scalar, ...], requests: pa.Table) -> pa.Table:
        return pa.table(
            _build_requests(key[0].as_py(), _merge(requests, how)[0], levels[1])
        )

    routed = asked.withColumn(
        "relay", F.pmod(F.xxhash64("sender"), F.lit(2 ** (levels[-1] - levels[0])))
    )
    groups = routed.repartition(tasks, "relay", "prefix").groupBy("relay", "prefix")
    relayed = _totals(
        groups.applyInArrow(relay_requests, _REQUEST_DDL),
        levels[1:],
        tasks,
        Combiner(how.merge, shape=how.shape),
    )
    with_parent = relayed.withColumn(
        "parent", F.shiftright("prefix", levels[1] - levels[0])
    )
    cogrouped = groups.cogroup(
        with_parent.repartition(tasks, "sender", "parent").groupBy("sender", "parent")
    )
    return cogrouped.applyInArrow(
        lambda requests, responses: _build_responses(requests, responses, how),
        _RESPONSE_DDL,
    )


def _serialize_blocks(rows: DataFrame, block_bytes: int) -> DataFrame:
    """Serialize rows into compressed blocks, stored so that every pass and task retry reads the same blocks."""

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(
            compression=pa.Codec("zstd", 3), use_threads=False
        )
        for block_id, batch in enumerate(
            rebatch_by_bytes(batches, block_bytes),
            TaskContext.get().partitionId() << 32,
        ):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            yield pa.record_batch(
                {"block": [block_id], "content": [sink.getvalue().to_pybytes()]}
            )

    return store(rows.mapInArrow(compress, "block BIGINT, content BINARY"))


def _deserialize_block(content: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        content.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def with_corpus_counts(
    rows: DataFrame,
    total_bytes: int,
    counters: Sequence[Callable[[pa.RecordBatch], KeyCounts]],
    finish: Callable[[pa.RecordBatch, TotalsLookup], pa.Table],
    schema: str,
    *,
    block_bytes: int = BATCH_BYTES,
    fan_in: int = 1024,
    turns_by_depth: Sequence[int] = (1,),
    how: Combiner = Combiner(),
) -> DataFrame:
    """Split ``rows``, which hold ``total_bytes`` of ``text``, into blocks and apply ``finish`` to each block.

    Each of the ``counters`` returns key counts for a block. In ``finish(block, totals)``, ``totals(n)`` returns the
    corpus-wide count of each key that counter ``n`` produced for the block. Counters are aggregated sequentially, so
    only one counter's keys are on disk at a time. Each aggregation level adds a copy of those keys, so
    ``turns_by_depth`` can split them over several passes: it lists the number of passes for one level, two levels, and
    so on. Results do not depend on ``turns_by_depth``, ``block_bytes`` or ``fan_in``.
    """
    prefix_bits = max(math.ceil(math.log2(total_bytes / block_bytes + 1)), 1)
    depth = math.ceil(prefix_bits / math.log2(fan_in))
    levels = [math.ceil(prefix_bits * level / depth) for level in range(1, depth + 1)]
    num_partitions = max(
        get_shuffle_partitions(rows.sparkSession), total_bytes // (16 * BATCH_BYTES)
    )
    num_passes = turns_by_depth[min(depth, len(turns_by_depth)) - 1]
    blocks = _serialize_blocks(rows, block_bytes)

    def compute_totals(counter_index: int, pass_index: int) -> DataFrame:
        def emit_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, content in zip(
                    batch["block"].to_pylist(), batch["content"]
                ):
                    yield _build_requests(
                        block_id,
                        counters[counter_index](_deserialize_block(content)),
                        levels[0],
                        pass_index,
                        num_passes,
                    )

        totals = _totals(
            blocks.mapInArrow(emit_requests, _REQUEST_DDL), levels, num_partitions, how
        )
        return store(totals).withColumn("tally", F.lit(counter_index))

    def finalize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        counter_indices = responses["tally"].to_numpy()
        return finish(
            _deserialize_block(block["content"][0]),
            lambda i: _assemble_responses(responses.filter(counter_indices == i), how),
        )

    passes = itertools.product(range(len(counters)), range(num_passes))
    all_responses = union_all(itertools.starmap(compute_totals, passes)).repartition(
        num_partitions, "sender"
    )
    cogrouped = (
        blocks.repartition(num_partitions, "block")
        .groupBy("block")
        .cogroup(all_responses.groupBy("sender"))
    )
    return cogrouped.applyInArrow(finalize_block, schema)
