"""Vectorized NumPy helpers for tokenizing text batches and hashing word n-grams, shared by the operators' tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_BYTES = 4 * 2**20
ROW_BYTES = 32

_LONG_WORD_BYTES = 32
_HASH_BASE = 0x9E3779B97F4A7C15
# The shifts and multipliers of the SplitMix64 finaliser.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def iter_balanced_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices of similar total size, each exceeding ``limit`` by at most one item."""
    offsets = sizes_to_offsets(sizes)
    target_offsets = np.linspace(
        0, offsets[-1], -(-offsets[-1] // limit), endpoint=False
    )
    split_points = np.unique(
        [0, *np.searchsorted(offsets, target_offsets), len(sizes)]
    ).tolist()
    return map(slice, split_points, split_points[1:])


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``target_bytes`` of ``text`` each, which bounds a task's working memory."""
    for batch in batches:
        for row_slice in iter_balanced_slices(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES, target_bytes
        ):
            yield batch[row_slice]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size into one array."""
    ends = np.cumsum(sizes, dtype=np.int64)
    indices = np.repeat(starts - ends + sizes, sizes)
    indices += np.arange(len(indices))
    return indices


def distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values. Requesting counts makes NumPy sort, which is much faster than its hash table."""
    return np.unique(values, return_counts=True)[0]


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values between each pair of consecutive offsets."""
    return np.diff(sizes_to_offsets(values)[offsets])


def to_utf8_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and per-text offsets. The input must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``to_utf8_buffer``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    for shift, multiplier in _MIX_STEPS:
        values = values ^ (values >> np.uint64(shift))
        values *= np.uint64(multiplier)
    return values


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` hashes that starts at each position, zero-padding past the end."""
    combined = hashes.copy()
    for step in range(1, width):
        combined *= np.uint64(_HASH_BASE)
        combined[:-step] += hashes[step:]
    return mix_hashes(combined)


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts: word ``i`` is ``data[starts[i]:ends[i]]``; ``bounds`` holds per-text word offsets."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, word_bytes: np.ndarray | None = None
    ) -> "Words":
        """Tokenize on whitespace, or on the byte values marked false in the lookup table ``word_bytes``."""
        data, text_offsets = to_utf8_buffer(texts)
        in_word = np.zeros(len(data) + 2, bool)
        in_word[1:-1] = _is_word_byte(data) if word_bytes is None else word_bytes[data]
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words as small integers. The codes are only valid within this batch."""
        words_and_gaps = to_binary_array(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return (
            words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
            .dictionary_encode()
            .indices.to_numpy()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches. Words are read eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        masks = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
        sizes = self.ends - self.starts
        hashes = sizes.astype(np.uint64) * np.uint64(_HASH_BASE)
        for offset in range(0, _LONG_WORD_BYTES, 8):
            active = np.flatnonzero(sizes > offset) if offset else slice(None)
            chunk = (
                uint64_view[self.starts[active] + offset]
                & masks[np.minimum(sizes[active] - offset, 8)]
            )
            hashes[active] = mix_hashes(hashes[active] ^ chunk)
        for i in np.flatnonzero(sizes > _LONG_WORD_BYTES):
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes
