"""Encode texts as arrays of token ids using the ``tokenizers`` library.

Most words in a corpus are repeats. If the tokenizer is guaranteed never to merge across word
boundaries, the encoder tokenizes each distinct word once and caches the result. The ids are
identical to those from encoding each text in one call, which is the fallback for other tokenizers.
"""

from __future__ import annotations

import hashlib
import json
import string
import unicodedata
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from marginbook.llm.arrays import sizes_to_offsets, batch_slices
from marginbook.llm.words import encode_utf8

# The two cache limits bound an encoder's memory usage. Uncached words are simply re-encoded.
_MAX_CACHE_ENTRIES = 2**20
_MAX_CACHED_LENGTH = 40
_BYTES_PER_CALL = 2**14
_ASCII_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()


@dataclass(frozen=True)
class TokenizerConfig:
    """A tokenizer's JSON ``definition`` and an optional ``end_id`` to append to every text.

    Special token strings in a text are encoded as those tokens unless ``specials_are_text`` is set.
    """

    definition: str
    end_id: int | None = None
    specials_are_text: bool = False

    @classmethod
    def from_file(
        cls,
        path: str | Path,
        end_id: int | None = None,
        specials_are_text: bool = False,
    ) -> TokenizerConfig:
        """Load a tokenizer file. Only the driver needs it; its contents ship with the job."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, specials_are_text)

    @property
    def sha256(self) -> str:
        return hashlib.sha256(self.definition.encode()).hexdigest()


class Encoder:
    """Serializes whole texts as little-endian unsigned ids of the narrowest ``id_type`` that fits."""

    def __init__(self, config: TokenizerConfig):
        self._tokenizer = tokenizer = Tokenizer.from_str(config.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = config.specials_are_text
        end_ids = [] if config.end_id is None else [config.end_id]
        max_id = max([*tokenizer.get_vocab().values(), *end_ids])
        self.id_type = np.dtype("<u2" if max_id < 2**16 else "<u4")
        self._ending = np.array(end_ids, self.id_type).tobytes()
        definition = json.loads(config.definition)
        self._token_bytes = _token_bytes(definition, max_id)
        self._edges = _PretokenBoundaries(definition.get("added_tokens") or [])
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's serialized ids followed by the end id, treating nulls as empty."""
        if self._token_bytes is None:
            encoded_texts = [
                self._ids([text.decode()]).tobytes() for text in encode_utf8(texts)
            ]
        else:
            encoded_texts = self._word_by_word(encode_utf8(texts))
        return [encoded + self._ending for encoded in encoded_texts]

    def _ids(self, segments: list[str]) -> np.ndarray:
        """Encode each text segment independently and return the concatenated ids."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [segments], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, self.id_type)

    def _word_by_word(self, texts: list[bytes]) -> list[bytes]:
        """Split the texts at word boundaries and encode the words through the cache."""
        content = b"".join([b"\n\n", *texts])
        data = np.frombuffer(content, np.uint8)
        text_offsets = 2 + sizes_to_offsets(list(map(len, texts)))
        is_boundary = self._edges.of(data, text_offsets)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(content)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        ids = self._of_words(words.dictionary).take(words.indices)
        ids_by_text = pa.LargeListArray.from_arrays(
            np.searchsorted(word_offsets, text_offsets), ids
        )
        return pc.binary_join(
            ids_by_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def _of_words(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False)
        encoded = list(map(self._known.get, words))
        cache_misses = np.array(
            [i for i, ids in enumerate(encoded) if ids is None], np.intp
        )
        sizes = pc.binary_length(distinct_words).to_numpy()[cache_misses]
        if len(self._known) + len(cache_misses) > _MAX_CACHE_ENTRIES:
            self._known.clear()
        for batch in batch_slices(sizes, _BYTES_PER_CALL):
            indices = cache_misses[batch].tolist()
            uncached_words = words[cache_misses[batch]].tolist()
            ids = self._ids(uncached_words)
            id_offsets = np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids]), sizes_to_offsets(sizes[batch])
            )
            packed = ids.tobytes()
            spans = pairwise((id_offsets * ids.itemsize).tolist())
            for i, word, (start, end) in zip(
                indices, uncached_words, spans, strict=True
            ):
                encoded[i] = packed[start:end]
                if len(word) <= _MAX_CACHED_LENGTH:
                    self._known[word] = encoded[i]
        return pa.array(encoded, pa.large_binary())


class _PretokenBoundaries:
    """Finds positions where the byte-level regex starts a new pre-token regardless of context.

    Boundaries occur before a space that follows non-whitespace, before punctuation that follows a
    letter or digit, and on both sides of a newline that precedes a word. A word therefore yields
    the same pre-token no matter what follows it. Bytes that could be part of an added token never
    create a boundary.
    """

    def __init__(self, added_tokens: list[dict]):
        contents = [token["content"].encode() for token in added_tokens]
        self._ends_blank = _build_whitespace_suffix_table()
        self._ends_word = _build_alphanumeric_suffix_table()
        self._is_mark, self._starts_word = np.zeros((2, 256), bool)
        self._is_mark[list(string.punctuation.encode())] = True
        self._is_mark[list(b"".join(contents))] = False
        if not any(b"\n" in content for content in contents):
            # No whitespace character starts with one of these bytes.
            self._starts_word[[*_ASCII_ALPHANUMERIC, *range(0xC3, 0xE0)]] = True
            self._starts_word[[content[0] for content in contents if content]] = False

    def of(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes preceded by a boundary. ``text_offsets`` delimits the texts."""
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data == ord(" "))
        is_boundary[spaces] = ~self._ends_blank[data[spaces - 2], data[spaces - 1]]
        punctuation = np.flatnonzero(self._is_mark[data])
        is_boundary[punctuation] = self._ends_word[
            data[punctuation - 2], data[punctuation - 1]
        ]
        line_starts = np.setdiff1d(
            np.flatnonzero(data[:-1] == ord("\n")) + 1, text_offsets
        )
        line_starts = line_starts[self._starts_word[data[line_starts]]]
        is_boundary[line_starts - 1] = is_boundary[line_starts] = True
        return is_boundary


class Decoder:
    """Decodes id arrays into texts, dropping the end id. Lossless for byte-level tokenizers."""

    def __init__(self, config: TokenizerConfig):
        self._tokenizer = Tokenizer.from_str(config.definition)
        self._body = slice(None if config.end_id is None else -1)

    def decode(self, ids: pa.ListArray) -> list[str]:
        sequences = (row.as_py()[self._body] for row in ids)
        return [
            self._tokenizer.decode(sequence, skip_special_tokens=False)
            for sequence in sequences
        ]


def _token_bytes(definition: dict, max_id: int) -> np.ndarray | None:
    """Return the text length in bytes of each token id, or None if per-word encoding is unsafe.

    Per-word encoding is safe for plain byte-level BPE, which drops no bytes and whose regex starts
    a new pre-token at every position found by ``_PretokenBoundaries``.
    """
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens") or []
    is_plain_bpe = (
        model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
        and not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added_tokens
        )
        and not any(token["single_word"] for token in added_tokens)
    )
    if not is_plain_bpe:
        return None
    sizes = np.zeros(max_id + 1, np.int64)
    sizes[list(model["vocab"].values())] = list(map(len, model["vocab"]))
    for token in added_tokens:
        sizes[token["id"]] = len(token["content"].encode())
    return sizes


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table, indexed by a text's last two bytes, of whether it may end in whitespace."""
    table = np.zeros((256, 256), bool)
    table[:, : ord(" ") + 1] = True
    # Older Unicode versions also classify the Mongolian vowel separator as whitespace.
    for char in (*filter(str.isspace, map(chr, range(0x80, 0x3001))), "\u180e"):
        table[tuple(char.encode()[-2:])] = True
    return table


def _build_alphanumeric_suffix_table() -> np.ndarray:
    """Build a lookup table of the final byte pairs that guarantee a trailing letter or digit."""
    table = np.zeros((256, 256), bool)
    table[:, list(_ASCII_ALPHANUMERIC)] = True
    # Include only characters that both old and new Unicode versions classify as letters.
    for letter in filter(str.isalpha, map(chr, range(0x80, 0x800))):
        table[tuple(letter.encode())] = unicodedata.ucd_3_2_0.category(
            letter
        ).startswith("L")
    return table
