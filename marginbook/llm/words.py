"""Tokenize batches of texts and compute 64-bit hashes of their words, n-grams and shingles."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marginbook.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    sizes_to_offsets,
    sliding_uint64,
    concat_ranges,
    mix64,
)

WHITESPACE = b" \t\n\v\f\r"

_PUNCTUATION = string.punctuation.encode()
_WHITESPACE_TO_SPACE = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE))
_PUNCTUATION_TO_SPACE = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]"


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


@dataclass(frozen=True)
class TokenizedTexts:
    """The byte span of each word in ``data``, and the index of each text's first word."""

    data: bytes
    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: Sequence[bytes]) -> TokenizedTexts:
        """Tokenize on ASCII whitespace."""
        data = b" ".join([b"", *texts, b""]).translate(_WHITESPACE_TO_SPACE)
        in_word = np.frombuffer(data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, ends = boundaries[0::2], boundaries[1::2]
        text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        return cls(data, starts, ends - starts, np.searchsorted(starts, text_starts))

    @classmethod
    def plain(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize after lowercasing and replacing punctuation with spaces, in any script."""
        lowercased = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
        )
        return cls.split(
            [text.translate(_PUNCTUATION_TO_SPACE) for text in encode_utf8(lowercased)]
        )

    def hashes(self, stem_length: int | None = None) -> RaggedArray:
        """Return each text's word hashes, optionally of only the first ``stem_length`` bytes."""
        sizes = (
            self.sizes if stem_length is None else np.minimum(self.sizes, stem_length)
        )
        return RaggedArray(_hash_spans(self.data, self.starts, sizes), self.bounds)

    def numbers(self) -> RaggedArray:
        """Dictionary-encode each text's words as collision-free ids starting at 1."""
        buffers = [
            None,
            *map(
                pa.py_buffer,
                (sizes_to_offsets(self.sizes), self.data.replace(b" ", b"")),
            ),
        ]
        words = pa.Array.from_buffers(pa.large_binary(), len(self.sizes), buffers)
        return RaggedArray(
            words.dictionary_encode().indices.to_numpy() + 1, self.bounds
        )


def _hash_spans(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash non-empty spans of any length, eight bytes at a time."""
    blocks = sliding_uint64(data)

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        excess_bits = (np.uint64(8) - np.minimum(remaining, np.uint64(8))) * np.uint64(
            8
        )
        return mix64((blocks[offsets] << excess_bits) + remaining * GOLDEN_RATIO_64)

    hashes = hash_blocks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    if len(long_spans):
        counts = (sizes[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, counts)
        block_offsets = 8 * concat_ranges(np.ones_like(counts), counts)
        tail_hashes = hash_blocks(
            starts[span_ids] + block_offsets, sizes[span_ids] - block_offsets
        )
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, sizes_to_offsets(counts)[:-1]
        )
    return hashes


def hash_ngrams(words: RaggedArray, offsets: Sequence[int]) -> RaggedArray:
    """Hash the words at the given ascending offsets, for each window that fits within a text.

    ``(0, 1, 2)`` gives trigrams, and ``(0, 2)`` gives skip-grams with a one-word gap.
    """
    num_windows = max(len(words.values) - offsets[-1], 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in offsets:
        hashes *= GOLDEN_RATIO_64
        hashes += words.values[offset : offset + num_windows] ^ np.uint64(offset)
    counts = np.maximum(words.sizes - offsets[-1], 0)
    return RaggedArray(
        mix64(hashes[concat_ranges(words.bounds[:-1], counts)]),
        sizes_to_offsets(counts),
    )


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the hashes of each text's distinct ``width``-word shingles, ignoring ASCII case.

    A text with fewer words yields a single shingle of all its words; one with no words yields none.
    """
    return hash_ngrams(
        _pad_to_width(_tokenize_lowercase(texts).hashes(), width), range(width)
    ).distinct()


def exact_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Like ``shingle_sets``, but return collision-free 0-based ids, valid only within this batch."""
    words = _pad_to_width(_tokenize_lowercase(texts).numbers(), width)
    counts = np.maximum(words.sizes - width + 1, 0)
    shingles = words.values[
        concat_ranges(words.bounds[:-1], counts)[:, None] + np.arange(width)
    ]
    shingle_type = pa.binary(width * shingles.itemsize)
    packed = pa.Array.from_buffers(
        shingle_type, len(shingles), [None, pa.py_buffer(shingles.ravel())]
    )
    return RaggedArray(
        packed.dictionary_encode().indices.to_numpy(), sizes_to_offsets(counts)
    ).distinct()


def _tokenize_lowercase(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.split([text.lower() for text in encode_utf8(texts)])


def _pad_to_width(words: RaggedArray, width: int) -> RaggedArray:
    """Zero-pad non-empty texts that have fewer than ``width`` words."""
    pad_counts = np.where(words.sizes > 0, np.maximum(width - words.sizes, 0), 0)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], pad_counts), 0)
    return RaggedArray(padded, sizes_to_offsets(words.sizes + pad_counts))
