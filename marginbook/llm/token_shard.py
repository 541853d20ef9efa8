"""File format, reader and writer for a token store shard.

    header   8 magic bytes, then the SHA-256 of the frames' compression dictionary
    frames   one checksummed zstandard frame per document, in ascending order of document id
    index    one ``INDEX_ENTRY_DTYPE`` record per document
    footer   the document count, as an 8-byte integer

All numbers are little-endian. Index entries have a fixed size, so any range of the index, and
therefore any single document, can be read without scanning the rest of the file.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard

from marginbook.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    merge_spans,
    concat_ranges,
)
from marginbook.llm.frames import byte_sizes

MAGIC = b"TOKENS\x00\x01"
INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("offset", "<i8"),
        ("size", "<u4"),
        ("start", "<i8"),
        ("n_tokens", "<u4"),
    ]
)
_FOOTER_BYTES = 8
# An index range with this many entries is cheaper to read in full than to bisect further.
_PAGE_ENTRIES = 2**11


def train_dictionary(samples: Sequence[bytes], size: int, level: int) -> bytes:
    """Train a zstandard dictionary on serialized id arrays, or use the raw samples if too few."""
    try:
        dictionary = zstandard.train_dictionary(
            size, list(samples), k=256, d=6, level=level
        )
    except zstandard.ZstdError:
        return b"".join([MAGIC, *samples])[:size]
    return dictionary.as_bytes()


def header(dictionary: bytes) -> bytes:
    return MAGIC + hashlib.sha256(dictionary).digest()


def index_crc(index: np.ndarray) -> int:
    """Return the CRC-32 of the index, covering the ids and offsets that frame checksums do not."""
    return zlib.crc32(index.tobytes())


class ShardWriter:
    """Serializes batches of ``doc_id``, ``n_tokens`` and ``frame``, and builds their ``index``."""

    def __init__(self, file_header: bytes):
        self._header = file_header
        self.index = np.zeros(0, INDEX_ENTRY_DTYPE)

    def chunks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
        yield self._header
        index_parts = []
        for batch in batches:
            entries = np.zeros(len(batch), INDEX_ENTRY_DTYPE)
            entries["doc_id"] = batch["doc_id"].fill_null(0)
            entries["has_id"] = batch["doc_id"].is_valid()
            entries["size"], entries["n_tokens"] = (
                byte_sizes(batch["frame"]),
                batch["n_tokens"],
            )
            index_parts.append(entries)
            yield b"".join(batch["frame"].to_pylist())
        self.index = index = np.concatenate(index_parts)
        index["offset"] = len(self._header) + sizes_to_offsets(index["size"])[:-1]
        index["start"] = sizes_to_offsets(index["n_tokens"])[:-1]
        yield index.tobytes() + len(index).to_bytes(_FOOTER_BYTES, "little")


class ShardReader:
    """Random-access shard reader. Raises on a corrupt shard or a dictionary mismatch."""

    def __init__(
        self, file: pa.NativeFile, name: str, dictionary: bytes, id_type: np.dtype
    ):
        self._file = file
        self._name = name
        self._id_type = id_type
        expected_header = header(dictionary)
        if file.read_at(len(expected_header), 0) != expected_header:
            raise ValueError(f"{name} is no token shard of this dictionary")
        index_end = file.size() - _FOOTER_BYTES
        self.documents = int.from_bytes(
            file.read_at(_FOOTER_BYTES, index_end), "little"
        )
        self._index_start = index_end - self.documents * INDEX_ENTRY_DTYPE.itemsize
        if self._index_start < len(expected_header):
            raise ValueError(f"{name} has lost its index")
        self._zstd = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )

    def entries(self, first: int, end: int) -> np.ndarray:
        """Read the index entries from ``first`` (inclusive) to ``end`` (exclusive)."""
        if end > self.documents:
            raise ValueError(
                f"{self._name} holds {self.documents} documents, not {end}"
            )
        size = (end - first) * INDEX_ENTRY_DTYPE.itemsize
        offset = self._index_start + first * INDEX_ENTRY_DTYPE.itemsize
        return np.frombuffer(self._file.read_at(size, offset), INDEX_ENTRY_DTYPE)

    def find(self, ids: np.ndarray) -> np.ndarray:
        """Look up entries by binary search of the on-disk index. ``ids`` must be sorted and unique.

        A single id costs a few probes and one page read. If the ids would touch most pages, the
        range is fetched in a single read.
        """

        def search_range(
            first: int, end: int, target_ids: np.ndarray
        ) -> Iterator[np.ndarray]:
            if not len(target_ids):
                return
            if end - first <= _PAGE_ENTRIES * len(target_ids):
                page = self.entries(first, end)
                page_ids = page["doc_id"][page["has_id"]]
                starts = np.searchsorted(page_ids, target_ids)
                yield page[
                    concat_ranges(
                        starts,
                        np.searchsorted(page_ids, target_ids, side="right") - starts,
                    )
                ]
                return
            middle = (first + end) // 2
            (pivot,) = self.entries(middle, middle + 1)
            if pivot["has_id"]:
                yield from search_range(
                    first, middle, target_ids[target_ids <= pivot["doc_id"]]
                )
                yield from search_range(
                    middle, end, target_ids[target_ids >= pivot["doc_id"]]
                )
            else:
                yield from search_range(first, middle, target_ids)

        return np.concatenate(
            [np.zeros(0, INDEX_ENTRY_DTYPE), *search_range(0, self.documents, ids)]
        )

    def ids(self, entries: np.ndarray) -> RaggedArray:
        """Read the token ids for the given entries, which must be in ascending order."""
        try:
            payloads = list(map(self._zstd.decompress, self._frames(entries)))
        except zstandard.ZstdError as error:
            raise ValueError(
                f"{self._name} holds a damaged document: {error}"
            ) from error
        bounds = sizes_to_offsets(entries["n_tokens"])
        if not np.array_equal(
            sizes_to_offsets(list(map(len, payloads))), bounds * self._id_type.itemsize
        ):
            raise ValueError(f"the index of {self._name} contradicts its documents")
        return RaggedArray(np.frombuffer(b"".join(payloads), self._id_type), bounds)

    def damaged(self, entries: np.ndarray) -> np.ndarray:
        """Return the entries whose frames are corrupt. ``entries`` must be in ascending order."""

        def is_valid_frame(frame: bytes, n_tokens: int) -> bool:
            expected_size = n_tokens * self._id_type.itemsize
            try:
                # Check the declared size first, since a corrupt one could cause a huge allocation.
                size_matches = zstandard.frame_content_size(frame) == expected_size
                return (
                    size_matches and len(self._zstd.decompress(frame)) == expected_size
                )
            except zstandard.ZstdError:
                return False

        valid_flags = map(
            is_valid_frame, self._frames(entries), entries["n_tokens"].tolist()
        )
        return entries[~np.fromiter(valid_flags, bool, len(entries))]

    def _frames(self, entries: np.ndarray) -> RaggedArray:
        """Read the compressed frames, coalescing adjacent ones into a single read."""
        spans = merge_spans(entries["offset"], entries["offset"] + entries["size"])
        content = b"".join(
            self._file.read_at(end - start, start) for start, end in zip(*spans)
        )
        return RaggedArray(content, sizes_to_offsets(entries["size"]))
