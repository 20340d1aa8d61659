"""Pack numeric rows into binary values, each holding a task's rows for one chunk, series and slot.

Spark can store and shuffle a pack at roughly the cost of a single row. Each packed row is a sequence of 64-bit words:
the timestamp, the tie-breaker, a null bitmask with one bit per value, and the values.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from tickloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

LEFT_SLOT = -1
MAX_VALUES = 63

_TIME, _TIE, _NULLS, _VALUES = range(4)
_ROWS_PER_BATCH = 2**17


def _rebatch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ROWS_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _factorize_groups(columns: Sequence[pa.Array]) -> np.ndarray:
    """Return a dense group ID for each row, grouping by all ``columns``. Nulls compare equal to each other."""
    group_ids = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        encoded = column.dictionary_encode(null_encoding="encode")
        if len(encoded.dictionary) > 1:
            combined = pa.array(
                group_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
            )
            group_ids = combined.dictionary_encode().indices.to_numpy().astype(np.int64)
    return group_ids


def _to_binary_array(words: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return one binary value for each slice of ``words`` rows between consecutive ``bounds``."""
    offsets = (bounds * words[0].nbytes).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(words)]
    )


def pack_batches(
    batches: Iterable[pa.RecordBatch], group_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Pack rows by ``group_cols``, recording each pack's row count in ``_size`` and its last row in ``_last``.

    The input columns are ``group_cols``, the timestamp, the tie-breaker and the values, in that order.
    """
    for batch in _rebatch(batches):
        time, tie, *values = batch.columns[len(group_cols) :]
        words = np.zeros((len(batch), _VALUES + len(values)), "<i8")
        words[:, _TIME], words[:, _TIE] = (
            time.fill_null(0).to_numpy(),
            tie.fill_null(-(2**63)).to_numpy(),
        )
        for index, value in enumerate(values):
            words[:, _VALUES + index] = value.fill_null(0).to_numpy().view(np.int64)
            if value.null_count:
                words[value.is_null().to_numpy(zero_copy_only=False), _NULLS] |= (
                    1 << index
                )
        group_ids = _factorize_groups(batch.columns[: len(group_cols)])
        order = np.lexsort((words[:, _TIE], words[:, _TIME], group_ids))
        bounds = np.flatnonzero(np.diff(group_ids[order], prepend=-1, append=-1))
        words = words.take(order, axis=0)
        last = words.take(bounds[1:] - 1, axis=0)
        last_fields = [
            last[:, _TIME].copy(),
            last[:, _TIE].copy(),
            _to_binary_array(last, np.arange(len(bounds))),
        ]
        yield pa.record_batch(
            [
                *batch.select(group_cols).take(order[bounds[:-1]]).columns,
                pa.array(np.diff(bounds)),
                pa.StructArray.from_arrays(last_fields, ["time", "tie", "words"]),
                _to_binary_array(words, bounds),
            ],
            [*group_cols, "_size", "_last", "_pack"],
        )


class _PackedChunks:
    """Packs for complete chunks, with each chunk mapped to its own range of sort keys.

    The first column of ``packs`` is the chunk's start time.
    """

    def __init__(
        self, packs: pa.RecordBatch, group_cols: Sequence[str], chunk_size: int
    ):
        self._packs, self._stride = packs, chunk_size + 1
        self.numbers = _factorize_groups(packs.select(group_cols).columns)

    def rows(
        self, slot: int, num_values: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the words, pack indices and sort keys of a slot's rows, in time order within each chunk.

        A seed row sorts immediately before the start of its chunk.
        """
        selected = np.flatnonzero(self._packs["_slot"].to_numpy() == slot)
        words = np.frombuffer(
            b"".join(self._packs["_pack"].take(selected).to_pylist()), "<i8"
        )
        words = words.reshape(-1, _VALUES + num_values)
        pack_idx = np.repeat(selected, self._packs["_size"].to_numpy()[selected])
        starts = self._packs.column(0).to_numpy()[pack_idx]
        sort_keys = self.numbers[pack_idx] * self._stride + np.where(
            words[:, _TIME] < starts, -1, words[:, _TIME] - starts
        )
        order = np.lexsort((words[:, _TIE], sort_keys))
        return words.take(order, axis=0), pack_idx[order], sort_keys[order]


def _unpack_columns(words: np.ndarray, dtypes: Sequence[pa.DataType]) -> list[pa.Array]:
    columns = np.ascontiguousarray(words.T)
    return [
        pa.array(
            columns[_VALUES + index], mask=columns[_NULLS] & (1 << index) != 0
        ).view(dtype)
        for index, dtype in enumerate(dtypes)
    ]


def match(
    batches: Iterable[pa.RecordBatch],
    group_cols: Sequence[str],
    chunk_size: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """As-of join each left row to the latest row in every slot at or before its timestamp.

    ``batches`` must contain all packs of each chunk it covers. ``schema`` lists the keys, the timestamp, the row
    number, a struct of the left values, and one column per slot. In one pack per chunk, ``_before`` holds the number
    of left rows that precede the chunk.
    """
    if not (batches := list(filter(len, batches))):
        return
    packs = pa.concat_batches(batches)
    chunks, (left_type, *slot_types) = (
        _PackedChunks(packs, group_cols, chunk_size),
        schema.types[len(group_cols) + 1 :],
    )
    left, left_pack_idx, left_sort_keys = chunks.rows(LEFT_SLOT, left_type.num_fields)
    group_ids = chunks.numbers[left_pack_idx]
    row_offsets = np.zeros(len(packs), np.int64)
    np.maximum.at(row_offsets, chunks.numbers, packs["_before"].fill_null(0).to_numpy())
    columns = [
        *packs.select(group_cols[1:]).take(left_pack_idx).columns,
        pa.array(left[:, _TIME].copy()),
        pa.array(
            row_offsets[group_ids]
            + np.arange(len(left))
            - group_ids.searchsorted(group_ids)
        ),
        pa.StructArray.from_arrays(
            _unpack_columns(left, [field.type for field in left_type]),
            fields=list(left_type),
        ),
    ]
    for slot, slot_type in enumerate(slot_types):
        dtypes = (
            [field.type for field in slot_type] if slot_type.num_fields else [slot_type]
        )
        right, right_pack_idx, right_sort_keys = chunks.rows(slot, len(dtypes))
        # Prepend an all-null sentinel row for unmatched left rows.
        right = np.concatenate([np.full((1, right.shape[1]), -1), right])
        match_idx = right_sort_keys.searchsorted(left_sort_keys, "right")
        match_idx[
            np.append(-1, chunks.numbers[right_pack_idx])[match_idx] != group_ids
        ] = 0
        values = _unpack_columns(right.take(match_idx, axis=0), dtypes)
        if slot_type.num_fields:
            values = [
                pa.StructArray.from_arrays(
                    values, fields=list(slot_type), mask=pa.array(match_idx == 0)
                )
            ]
        columns += values
    yield pa.record_batch(columns, schema.names)
