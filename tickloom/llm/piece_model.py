"""Batch encoding and decoding for SentencePiece models with byte fallback."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tickloom.llm.piece_lattice import Lattice
from tickloom.llm.words import (
    sizes_to_offsets,
    to_binary_array,
    iter_balanced_slices,
    to_utf8_buffer,
)

SPACE_MARK = "▁"
CELLS_PER_BATCH = 250_000


class PieceModel:
    """A ``sentencepiece``-compatible tokenizer for BPE and unigram models without user-defined symbols.

    Normalised text and the lattice use a plain space in place of the model's whitespace marker.
    """

    def __init__(self, path: str):
        self._library = processor = SentencePieceProcessor(model_file=path)
        piece_ids = range(processor.get_piece_size())
        pieces = [
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            for piece_id in piece_ids
        ]
        scores = [processor.get_score(piece_id) for piece_id in piece_ids]
        self._byte_ids = np.array(
            [piece_id for piece_id in piece_ids if processor.is_byte(piece_id)],
            np.int32,
        )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        ids = {
            pieces[i]: i
            for i in piece_ids
            if not any(check(i) for check in special_checks)
        }
        if len(self._byte_ids) != 256 or any(" " in piece.lstrip(" ") for piece in ids):
            raise ValueError(
                f"{path} must have byte fallback, and no piece that spans two words"
            )
        # BPE scores are integer ranks, whereas unigram scores are log-probabilities.
        self.lattice = Lattice(
            ids,
            scores,
            processor.unk_id(),
            merges=all(score.is_integer() for score in scores),
        )
        mergeable_code_points = {
            ord(char) for piece in ids if len(piece) > 1 for char in piece
        }
        self._stands_alone = ~np.isin(np.arange(2**16), list(mergeable_code_points))

        surfaces = [
            piece.encode() if piece in ids else processor.decode([i]).encode()
            for i, piece in enumerate(pieces)
        ]
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.large_binary())
        adds_dummy_prefix = processor.normalize("a").startswith(SPACE_MARK)
        self._opens_with_added_space = np.array(
            [adds_dummy_prefix and piece.startswith(" ") for piece in pieces]
        )

    def normalise(self, texts: Sequence[str]) -> list[str]:
        """Apply the model's normalisation rules to each text."""
        return [
            self._library.normalize(text).replace(SPACE_MARK, " ") for text in texts
        ]

    def _encode_words(self, words: list[str]) -> pa.Array:
        ids, offsets, ends = self.lattice.segment(words)
        unknown_indices = np.flatnonzero(ids == self.lattice.unknown)
        word_indices = np.searchsorted(offsets, unknown_indices, side="right") - 1
        fallback_bytes = [
            words[i][end - 1].encode()
            for i, end in zip(word_indices, ends[unknown_indices])
        ]
        sizes = np.ones(len(ids), np.int64)
        sizes[unknown_indices] = [len(char_bytes) for char_bytes in fallback_bytes]
        ids = np.repeat(ids, sizes)
        ids[ids == self.lattice.unknown] = self._byte_ids[
            np.frombuffer(b"".join(fallback_bytes), np.uint8)
        ]
        return pa.ListArray.from_arrays(
            sizes_to_offsets(sizes)[offsets].astype(np.int32), ids
        )

    def encode(self, normalised_texts: Sequence[str]) -> pa.Array:
        """Encode normalised texts as token ids. No piece spans two words, so each distinct word is encoded only once.

        Scripts without spaces are split before every three-byte character that appears in no multi-character piece.
        """
        data, text_offsets = to_utf8_buffer(
            pa.array(normalised_texts, pa.large_string())
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        three_byte_starts = np.flatnonzero(data >> 4 == 0xE)
        first, second, third = (
            data[three_byte_starts + i].astype(np.int64) for i in range(3)
        )
        is_boundary[three_byte_starts] = self._stands_alone[
            (first & 0x0F) << 12 | (second & 0x3F) << 6 | third & 0x3F
        ]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        unique_words = words.dictionary.view(pa.large_string())
        slices = list(
            iter_balanced_slices(
                pc.binary_length(unique_words).to_numpy(), CELLS_PER_BATCH
            )
        ) or [slice(0)]
        encoded = pa.concat_arrays(
            [
                self._encode_words(unique_words[rows].to_numpy(False).tolist())
                for rows in slices
            ]
        )
        ids = encoded.take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    def decode(self, sequences: pa.Array) -> pa.Array:
        """Decode lists of token ids to text. Nulls are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        ids = sequences.flatten()
        offsets = sizes_to_offsets(
            pc.list_value_length(sequences).fill_null(0).to_numpy()
        )
        data, byte_offsets = to_utf8_buffer(self._surfaces.take(ids))
        starts = byte_offsets[offsets[:-1]]
        ends = byte_offsets[offsets[1:]]
        non_empty = starts < ends
        first_visible = (
            np.searchsorted(byte_offsets, starts[non_empty], side="right") - 1
        )
        starts[non_empty] += self._opens_with_added_space[
            ids.take(first_visible).to_numpy()
        ]
        return pa.array(
            [
                str(data[start:end], "utf-8", "replace")
                for start, end in zip(starts, ends)
            ],
            pa.string(),
        )
