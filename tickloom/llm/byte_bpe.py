"""Encode text with a ``tokenizers`` file, using a fast path that yields identical IDs for plain byte-level BPE."""

import json
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tickloom.llm.words import sizes_to_offsets, to_binary_array, to_utf8_buffer

# The pre-tokenization regex that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 and up, in order.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# tiktoken's regex engine fails on very long runs of a single character class.
_MAX_FAST_PATH_LENGTH = 500_000


def _is_printable(data: np.ndarray) -> np.ndarray:
    return (data > 0x20) & (data < 0x7F)


def _merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to IDs, or return None unless the tokenizer is plain byte-level BPE with IDs in merge order."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        model.get("dropout"),
    )
    tokenizer_type = (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex"),
    )
    if tokenizer_type != ("BPE", "ByteLevel", True) or any(unsupported_options):
        return None
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE}
    char_to_byte |= {
        chr(0x100 + n): byte
        for n, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
    }
    merged_tokens = [
        "".join(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]
    token_ids = [model["vocab"][token] for token in merged_tokens]
    if (
        token_ids != sorted(set(token_ids))
        or not char_to_byte.keys() <= model["vocab"].keys()
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in (*char_to_byte, *merged_tokens)
    }


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer definition, loaded once so that executors do not need access to the file."""

    source: str
    ranks: dict[bytes, int] | None
    added_tokens: tuple[str, ...]

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Load a JSON file in the ``tokenizers`` format."""
        source = Path(path).read_text(encoding="utf-8")
        config = json.loads(source)
        return cls(
            source,
            _merge_ranks(config),
            tuple(token["content"] for token in config["added_tokens"]),
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.source)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _quick(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte_bpe",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    def encode(self, text: str) -> np.ndarray:
        """Return the token IDs of the full text, matching ``tokenizers`` with ``add_special_tokens=False``.

        tiktoken applies the same merges several times faster, so it is used whenever the tokenizer and text allow.
        """
        if (
            self.ranks
            and len(text) <= _MAX_FAST_PATH_LENGTH
            and not any(token in text for token in self.added_tokens)
        ):
            return self._quick.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.bincount(
            list(self.ranks.values()), list(map(len, self.ranks))
        ).astype(np.int64)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self.encode(text.decode()) for text in texts.to_pylist()],
            pa.list_(pa.uint32()),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode whole space-prefixed words in one call, then split the IDs by word using token byte lengths."""
        data, byte_offsets = to_utf8_buffer(words)
        token_ids = self._quick.encode_to_numpy(
            str(data, "utf-8"), disallowed_special=()
        )
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[token_ids]), byte_offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), token_ids)

    def encode_all(self, texts: pa.Array | pa.ChunkedArray) -> pa.Array:
        """Encode each text as ``encode`` would, computing merges only once per distinct word.

        The pre-tokenizer always splits between a printable character and a following space, so it is safe to split
        texts there in advance.
        """
        if not self.ranks or any(" " in token for token in self.added_tokens):
            return self._encode_each(texts.cast(pa.large_binary()))
        data, text_offsets = to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == 0x20) & _is_printable(data[:-1])
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()

        distinct_words = words.dictionary
        data, distinct_offsets = to_utf8_buffer(distinct_words)
        is_batchable = (data[distinct_offsets[:-1]] == 0x20) & _is_printable(
            data[distinct_offsets[1:] - 1]
        )
        is_batchable &= np.diff(distinct_offsets) <= _MAX_FAST_PATH_LENGTH
        for token in self.added_tokens:
            is_batchable &= ~pc.match_substring(distinct_words, token).to_numpy(
                zero_copy_only=False
            )
        encoded = [
            self._encode_words(distinct_words.filter(is_batchable)),
            self._encode_each(distinct_words.filter(~is_batchable)),
        ]
        encoded_indices = (
            np.where(
                is_batchable,
                np.cumsum(is_batchable),
                np.cumsum(~is_batchable) + is_batchable.sum(),
            )
            - 1
        )
        token_ids = pa.concat_arrays(encoded).take(encoded_indices[words.indices])
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(np.searchsorted(word_offsets, text_offsets)),
            token_ids.values,
        )
