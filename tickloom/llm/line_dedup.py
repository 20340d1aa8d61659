"""Remove boilerplate by deduplicating lines shared by many documents, keeping each in only one document.

1. Map each line to a narrow row: the 128-bit hash of its key, its document and its position.
2. Range-partition and sort the rows by hash, document and position. Partitioning on all three avoids skew: a line that
   appears in a third of the corpus is spread over as many tasks as needed.
3. Stream each partition and keep the first occurrences of every hash. Only a partition's first and last hash can also
   occur in other partitions, so the first few documents for those hashes are reshuffled for a second pass.
4. Aggregate the results into one compressed bitmap per document. No text is shuffled to compute them.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.corpus import (
    ROW_KEY,
    broadcast_if_small,
    keyed_documents,
    row_key_join_condition,
    text_or_empty,
    text_rows,
)
from tickloom.llm.splice import with_new_text
from tickloom.llm.words import rebatch_by_bytes
from tickloom.session import get_shuffle_partitions, store

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_HASH_COLUMNS = ("high", "low")
_OCCURRENCES_SCHEMA = "high BIGINT, low BIGINT, doc_id BIGINT, text_hash BIGINT, position INT, n_lines INT"
_ROWS_PER_RANGE = 2_000_000


@dataclass(frozen=True)
class LineDedupRule:
    """Settings that determine which lines are boilerplate and which occurrences are kept.

    A line's key is the line trimmed of whitespace and ASCII-lowercased. A key of at least ``min_chars`` code points
    that appears in at least ``min_documents`` documents is kept only in the document with the largest id. With
    ``once``, that document keeps only its first occurrence of the key.
    """

    min_chars: int = 20
    min_documents: int = 3
    once: bool = False

    def __post_init__(self):
        if self.min_documents < 1:
            raise ValueError("a line has at least one holder")


def pack_bitmap(flags: np.ndarray) -> bytes:
    """Pack boolean flags into a DEFLATE-compressed bitmap."""
    return zlib.compress(np.packbits(flags), wbits=-zlib.MAX_WBITS)


def unpack_bitmap(bitmap: bytes, size: int) -> np.ndarray:
    """Decode ``size`` boolean flags from a bitmap created by ``pack_bitmap``."""
    return np.unpackbits(
        np.frombuffer(zlib.decompress(bitmap, -zlib.MAX_WBITS), np.uint8), count=size
    ).view(bool)


def extract_line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per line of each distinct document, skipping lines whose key is shorter than ``min_chars``."""

    def hash_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            lines = pc.split_pattern(batch["text"], "\n")
            keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), _WHITE_SPACE))
            eligible_indices = np.flatnonzero(
                pc.utf8_length(keys).to_numpy() >= min_chars
            )
            digests = b"".join(
                map(
                    xxhash.xxh3_128_digest,
                    keys.take(eligible_indices).cast(pa.large_binary()).to_pylist(),
                )
            )
            doc_indices = pc.list_parent_indices(lines).to_numpy()[eligible_indices]
            columns = {
                **dict(
                    zip(
                        _HASH_COLUMNS, np.frombuffer(digests, np.int64).reshape(-1, 2).T
                    )
                ),
                **{name: batch[name].take(doc_indices) for name in ROW_KEY},
                "position": (
                    eligible_indices - lines.offsets.to_numpy()[doc_indices]
                ).astype(np.int32),
                "n_lines": lines.value_lengths().take(doc_indices),
            }
            yield pa.record_batch(columns)

    return text_rows(keyed_documents(docs)).mapInArrow(hash_lines, _OCCURRENCES_SCHEMA)


def _flag_group_starts(*columns: pa.Array) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column. Columns must have no nulls."""
    arrays = [column.to_numpy(zero_copy_only=False) for column in columns]
    return np.append(
        True, np.any([array[1:] != array[:-1] for array in arrays], axis=0)
    )


def _flag_duplicate_lines(
    rows: pa.RecordBatch, rule: LineDedupRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For sorted rows, return hash group ids, a mask of each group's first ``min_documents`` docs, and a drop mask."""
    is_new_hash = _flag_group_starts(*(rows[name] for name in _HASH_COLUMNS))
    is_new_doc = is_new_hash | _flag_group_starts(
        rows["doc_id"].fill_null(0), rows["doc_id"].is_null(), rows["text_hash"]
    )
    group_ids = np.cumsum(is_new_hash) - 1
    running_doc_counts = np.cumsum(is_new_doc)
    doc_ranks = running_doc_counts - running_doc_counts[is_new_hash][group_ids]
    is_common = (np.bincount(group_ids[is_new_doc]) >= rule.min_documents)[group_ids]
    return (
        group_ids,
        doc_ranks < rule.min_documents,
        is_common & (~is_new_hash if rule.once else doc_ranks > 0),
    )


def _scan_sorted_partitions(
    partitioned_df: DataFrame, rule: LineDedupRule, whole_hashes: bool
) -> DataFrame:
    """Return the occurrences to drop, plus ``undecided`` partition-boundary rows unless ``whole_hashes`` is set.

    ``whole_hashes`` means that no hash spans partitions. Occurrences beyond a hash's first ``min_documents`` documents
    are always dropped, so only rows from those first documents are carried over between batches.
    """

    def with_undecided_flag(rows: pa.RecordBatch, is_undecided: bool) -> pa.RecordBatch:
        return rows.append_column("undecided", pa.repeat(is_undecided, len(rows)))

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover, at_start = [], not whole_hashes
        for batch in batches:
            rows = pa.concat_batches([*carryover, batch])
            group_ids, is_leading_doc, should_drop = _flag_duplicate_lines(rows, rule)
            is_pending = is_leading_doc & (group_ids == group_ids[-1])
            is_undecided = is_leading_doc & (group_ids == 0) & at_start & ~is_pending
            yield with_undecided_flag(
                rows.filter(should_drop & ~is_pending & ~is_undecided), False
            )
            yield with_undecided_flag(rows.filter(is_undecided), True)
            carryover = [rows.filter(is_pending)]
            at_start = at_start and group_ids[-1] == 0
        for rows in carryover:
            yield (
                with_undecided_flag(
                    rows.filter(_flag_duplicate_lines(rows, rule)[2]), False
                )
                if whole_hashes
                else with_undecided_flag(rows, True)
            )

    return partitioned_df.sortWithinPartitions(*_sort_order()).mapInArrow(
        scan_partition, f"{_OCCURRENCES_SCHEMA}, undecided BOOLEAN"
    )


def _sort_order() -> list:
    return [
        *_HASH_COLUMNS,
        F.desc_nulls_last("doc_id"),
        F.desc("text_hash"),
        "position",
    ]


def find_lines_to_drop(occurrences: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return the occurrences that ``rule`` drops, given the materialised output of ``extract_line_occurrences``."""
    n_partitions = max(
        get_shuffle_partitions(occurrences.sparkSession),
        occurrences.count() // _ROWS_PER_RANGE,
    )
    first_pass_df = store(
        _scan_sorted_partitions(
            occurrences.repartitionByRange(n_partitions, *_sort_order()),
            rule,
            whole_hashes=False,
        )
    )
    boundary_df = (
        first_pass_df.filter("undecided").drop("undecided").repartition(*_HASH_COLUMNS)
    )
    return (
        first_pass_df.filter("NOT undecided")
        .union(_scan_sorted_partitions(boundary_df, rule, whole_hashes=True))
        .drop("undecided")
    )


def build_keep_bitmaps(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Build and materialise a bitmap of the lines to keep for each document that has lines to drop.

    Returns ``doc_id``, ``text_hash``, ``n_lines``, ``n_dropped`` and ``keep`` (encoded with ``pack_bitmap``). Texts are
    split on line feeds only, so a null or empty text is one empty line. Duplicate rows count as one document and share
    a bitmap. Null ids rank last, and different texts with the same id are ranked by descending ``text_hash``.
    """

    @F.arrow_udf("binary")
    def encode_keep_bitmap(drop_positions: pa.Array, line_counts: pa.Array) -> pa.Array:
        keep_masks = (
            np.bincount(positions, minlength=size) == 0
            for positions, size in zip(
                drop_positions.to_pylist(), line_counts.to_pylist()
            )
        )
        return pa.array(list(map(pack_bitmap, keep_masks)), pa.binary())

    dropped_df = find_lines_to_drop(
        store(extract_line_occurrences(docs, rule.min_chars)), rule
    )
    per_doc_df = dropped_df.groupBy(*ROW_KEY, "n_lines").agg(
        F.collect_list("position").alias("positions")
    )
    count_columns = F.expr("bigint(n_lines) AS n_lines"), F.expr(
        "bigint(size(positions)) AS n_dropped"
    )
    return store(
        per_doc_df.select(
            *ROW_KEY,
            *count_columns,
            encode_keep_bitmap("positions", "n_lines").alias("keep"),
        )
    )


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, count_as: str | None = None
) -> DataFrame:
    """Filter each document's lines using the output of ``build_keep_bitmaps``, and update ``n_chars``.

    A text becomes empty if all its lines are dropped. Texts with no dropped lines, including nulls, are unchanged and
    never leave the JVM. ``count_as`` names an optional column for the number of lines dropped from each row.
    """

    def filter_lines(text: str, bitmap: bytes) -> str:
        lines = text.split("\n")
        return "\n".join(compress(lines, unpack_bitmap(bitmap, len(lines))))

    @F.arrow_udf("string")
    def filter_lines_udf(texts: pa.Array, keep_bitmaps: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), keep_bitmaps.to_pylist())
        return pa.array(
            [filter_lines(text, bitmap) if bitmap else None for text, bitmap in pairs],
            pa.string(),
        )

    bitmaps = broadcast_if_small(bitmaps.drop("n_lines"), "64 + octet_length(keep)")
    count_columns = (
        {count_as: F.coalesce(bitmaps["n_dropped"], F.lit(0))} if count_as else {}
    )
    new_text = filter_lines_udf(
        F.when(bitmaps["keep"].isNotNull(), text_or_empty(docs)), bitmaps["keep"]
    )
    return with_new_text(
        docs,
        docs.join(bitmaps, row_key_join_condition(bitmaps, docs), "left"),
        new_text,
        **count_columns,
    )


def drop_repeated_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Remove duplicate lines according to ``rule``, preserving all rows and columns."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs, rule))
