"""Binary storage for a tokenized corpus, with random access to individual documents.

Each document's token ids are compressed separately. Short documents compress poorly on their own,
so all documents share one zstandard dictionary, trained on a sample of serialized token id arrays.

    dictionary.zstd       the shared compression dictionary
    shard-NNNNNN.tokens   consecutive doc id ranges, each with an offset index; see ``token_shard``
    store.json            the dictionary and tokenizer hashes, and each shard's index checksum

Texts are tokenized and compressed map-side, so only the compressed frames are shuffled.
``store.json`` is written last as the commit marker; a folder without it is not a valid store.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.llm.arrays import RaggedArray, sizes_to_offsets, batch_slices
from marginbook.llm.frames import Batches, map_batches, text_slices, sanitize_text
from marginbook.llm.token_ids import Decoder, Encoder, TokenizerConfig
from marginbook.llm.token_shard import (
    ShardReader,
    ShardWriter,
    header,
    index_crc,
    train_dictionary,
)
from marginbook.session import run_concurrently, task_slots
from marginbook.storage.folder import Folder
from marginbook.storage.task_files import TaskFolder, staged

DICTIONARY_FILE = "dictionary.zstd"
METADATA_FILE = "store.json"

_TEXT_BYTES_PER_BATCH = 2**22
_TOKENS_PER_BATCH = 2**20
_TOKENS_PER_READ = 2**25
_MIN_SHARD_BYTES = 2**17
_DOCUMENTS_PER_SHARD = 10**6
# Caps the shard list, the only output collected to the driver. Past this limit, shards get larger.
_MAX_SHARDS = 200_000
_MAX_DOC_ID = np.iinfo(np.int64).max

_FRAME_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "doc_id": pa.int64(),
        "tie": pa.float64(),
        "n_tokens": pa.int64(),
        "frame": pa.binary(),
    }
)
_SHARD_SCHEMA = pa.schema(
    {"name": pa.string()}
    | dict.fromkeys(
        ["first_id", "last_id", "documents", "tokens", "index_crc"], pa.int64()
    )
)
_READ_RANGE_SCHEMA = pa.schema(
    {"name": pa.string()} | dict.fromkeys(["start", "first", "end"], pa.int64())
)
_TEXT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "text": pa.string()}
)
_CORRUPTION_SCHEMA = pa.schema(
    {"name": pa.string(), "finding": pa.string()}
    | dict.fromkeys(["first_id", "last_id", "documents"], pa.int64())
)


@dataclass(frozen=True)
class StoreSettings:
    """Compression and sharding settings. They do not affect the data that is read back.

    A dictionary of ``dictionary_bytes`` is trained on at most ``sample_rows`` documents of at
    most ``short_bytes`` each. Each shard covers about ``shard_bytes`` of text, or less if that
    would leave cores idle.
    """

    dictionary_bytes: int = 110 * 2**10
    sample_rows: int = 2_000
    short_bytes: int = 4 * 2**10
    level: int = 3
    shard_bytes: int = 512 * 2**20


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_config: TokenizerConfig,
    settings: StoreSettings = StoreSettings(),
) -> TokenStore:
    """Tokenize each text in full and write the tokens to a new or empty folder in ``doc_id`` order.

    Each row is one document; duplicates are kept. Rows with the same id are ordered by a hash of
    their text, and null ids sort last. A null or empty text produces only the end token. All other
    columns are ignored regardless of name, and empty input produces a store with no shards.
    """
    spark = docs.sparkSession
    folder = Folder.at(spark, path)
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    count = texts.count()
    short_texts, mean_size = _sample_texts(texts, count, settings)
    encoder = Encoder(tokenizer_config)

    def build_dictionary() -> bytes:
        samples = encoder.encode(short_texts)
        return train_dictionary(samples, settings.dictionary_bytes, settings.level)

    compute_bounds = partial(
        _compute_shard_bounds, texts, count, count * mean_size, settings
    )
    dictionary, bounds = run_concurrently(spark, [build_dictionary, compute_bounds])
    shared = spark.sparkContext.broadcast((vars(tokenizer_config), dictionary, bounds))
    tiebreaker = F.shiftrightunsigned(F.xxhash64("text"), 32) * 2.0**-32
    sorted_df = (
        map_batches(
            texts.withColumn("tie", tiebreaker),
            partial(_frames, shared, settings.level),
            _FRAME_SCHEMA,
        )
        .repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions(F.asc_nulls_last("doc_id"), "tie", "frame")
    )
    with staged(folder) as target:
        target.write(DICTIONARY_FILE, [dictionary])
        shards_df = map_batches(
            sorted_df, partial(_write_shard, target, header(dictionary)), _SHARD_SCHEMA
        )
        shards = shards_df.toArrow().sort_by("name")
    shared.destroy()

    token_offsets = sizes_to_offsets(shards["tokens"].to_numpy())[:-1]
    metadata = {
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "tokenizer_sha256": tokenizer_config.sha256,
        "end_id": tokenizer_config.end_id,
        "id_type": encoder.id_type.str,
        "shards": shards.append_column("start", pa.array(token_offsets)).to_pylist(),
    }
    folder.publish(METADATA_FILE, metadata)
    return TokenStore(spark, folder.path)


class TokenStore:
    """Reader for a committed store. The dictionary is verified against its recorded hash on open.

    Documents are read as ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``.
    ``ids`` is an array or, if ``packed``, the bytes of little-endian unsigned 32-bit integers.
    """

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder.at(spark, path)
        if not (folder / METADATA_FILE).exists():
            raise FileNotFoundError(f"{folder.path} holds no finished token store")
        self.spark = spark
        self.record = folder.record(METADATA_FILE)
        root = TaskFolder.of(folder)
        with root.open(DICTIONARY_FILE) as file:
            dictionary = file.read()
        if hashlib.sha256(dictionary).hexdigest() != self.record["dictionary_sha256"]:
            raise ValueError(
                f"the dictionary in {folder.path} is not the one that was written"
            )
        self._files = _ShardFiles(root, dictionary, np.dtype(self.record["id_type"]))

    def read(
        self, packed: bool = False, tokens_per_task: int = _TOKENS_PER_READ
    ) -> DataFrame:
        """Read all documents, splitting large shards across tasks by index range."""
        read_ranges = [
            shard | {"first": first, "end": min(first + step, shard["documents"])}
            for shard in self.record["shards"]
            for step in [
                math.ceil(shard["documents"] * tokens_per_task / (shard["tokens"] + 1))
            ]
            for first in range(0, shard["documents"], step)
        ]
        tasks_df = self._one_per_task(read_ranges, _READ_RANGE_SCHEMA)
        return map_batches(
            tasks_df, partial(self._files.read, packed), _document_schema(packed)
        )

    def fetch(self, doc_ids: DataFrame, packed: bool = False) -> DataFrame:
        """Look up documents by ``doc_id``, reading only their frames and index pages.

        Null and unknown ids return no rows, and the requested ids are deduplicated.
        """
        shards_with_ids = [
            shard for shard in self.record["shards"] if shard["first_id"] is not None
        ]
        ids_df = (
            doc_ids.select(F.col("doc_id").cast("long"))
            .dropna()
            .distinct()
            .orderBy("doc_id")
        )
        return map_batches(
            ids_df,
            partial(self._files.fetch, shards_with_ids, packed),
            _document_schema(packed),
        )

    def texts(
        self, tokenizer_config: TokenizerConfig, doc_ids: DataFrame | None = None
    ) -> DataFrame:
        """Return ``doc_id``, ``start`` and decoded ``text`` for all documents, or for ``doc_ids``.

        This is the text a model will see. Null texts are returned as empty strings. Raises
        ``ValueError`` if the tokenizer differs from the one that wrote the store.
        """
        if tokenizer_config.sha256 != self.record["tokenizer_sha256"]:
            raise ValueError("this store was written with another tokenizer")
        shared = self.spark.sparkContext.broadcast(
            (tokenizer_config.definition, self.record["end_id"])
        )
        tokens_df = self.read() if doc_ids is None else self.fetch(doc_ids)
        return map_batches(tokens_df, partial(_texts, shared), _TEXT_SCHEMA)

    def damage(self) -> DataFrame:
        """Report all corruption in the store, unlike ``read``, which fails on the first error.

        Each row has the shard ``name``, a ``finding``, and the number of ``documents`` lost from
        ``first_id`` through ``last_id``. A corrupt ``frame`` loses one document. A ``missing``
        shard, or one whose header or index is ``unusable``, loses all of its documents. An intact
        store returns no rows.
        """
        tasks_df = self._one_per_task(self.record["shards"], _SHARD_SCHEMA)
        return map_batches(tasks_df, self._files.damage, _CORRUPTION_SCHEMA)

    def _one_per_task(self, rows: list[dict], schema: pa.Schema) -> DataFrame:
        task_ids = pa.array(range(len(rows)), pa.int32())
        table = pa.Table.from_pylist(rows, schema).append_column("task", task_ids)
        return self.spark.createDataFrame(table).repartitionById(
            max(len(rows), 1), "task"
        )


@dataclass(frozen=True)
class _ShardFiles:
    """Executor-side access to the shard files."""

    root: TaskFolder
    dictionary: bytes
    id_type: np.dtype

    def read(self, packed: bool, batches: Batches) -> Iterator[dict]:
        for read_range in chain.from_iterable(batch.to_pylist() for batch in batches):
            with self.root.open(read_range["name"]) as file:
                reader = ShardReader(
                    file, read_range["name"], self.dictionary, self.id_type
                )
                entries = reader.entries(read_range["first"], read_range["end"])
                yield from _decode_entries(reader, entries, read_range["start"], packed)

    def fetch(
        self, shards: list[dict], packed: bool, batches: Batches
    ) -> Iterator[dict]:
        first_ids, last_ids = (
            [shard[key] for shard in shards] for key in ("first_id", "last_id")
        )
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            low = np.searchsorted(doc_ids, first_ids)
            high = np.searchsorted(doc_ids, last_ids, side="right")
            for i in np.flatnonzero(low < high):
                shard, shard_doc_ids = shards[i], doc_ids[low[i] : high[i]]
                with self.root.open(shard["name"]) as file:
                    reader = ShardReader(
                        file, shard["name"], self.dictionary, self.id_type
                    )
                    yield from _decode_entries(
                        reader, reader.find(shard_doc_ids), shard["start"], packed
                    )

    def damage(self, batches: Batches) -> Iterator[dict]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard_row = {
                column: [shard.get(column)] for column in _CORRUPTION_SCHEMA.names
            }
            if self.root.size(shard["name"]) is None:
                yield shard_row | {"finding": ["missing"]}
                continue
            try:
                yield self._bad_frames(shard)
            except ValueError:
                yield shard_row | {"finding": ["unusable"]}

    def _bad_frames(self, shard: dict) -> dict:
        with self.root.open(shard["name"]) as file:
            reader = ShardReader(file, shard["name"], self.dictionary, self.id_type)
            index = reader.entries(0, shard["documents"])
            if index_crc(index) != shard["index_crc"]:
                raise ValueError(
                    f"the index of {shard['name']} is not the one that was written"
                )
            slices = batch_slices(index["n_tokens"] + 1, _TOKENS_PER_BATCH)
            corrupt_entries = np.concatenate(
                [reader.damaged(index[row_slice]) for row_slice in slices]
            )
        doc_ids = pa.array(
            corrupt_entries["doc_id"].copy(), mask=~corrupt_entries["has_id"]
        )
        constants = {"name": shard["name"], "finding": "frame", "documents": 1}
        columns = {
            column: [value] * len(corrupt_entries)
            for column, value in constants.items()
        }
        return columns | {"first_id": doc_ids, "last_id": doc_ids}


def _sample_texts(
    texts: DataFrame, count: int, settings: StoreSettings
) -> tuple[pa.Array, float]:
    """Return the short texts in a deterministic sample, and the mean size of all sampled texts."""
    size = F.octet_length("text")
    row_hash = F.xxhash64("doc_id", "text")
    sample = (
        texts.where(F.pmod(row_hash, F.lit(max(count // settings.sample_rows, 1))) == 0)
        .select(row_hash, size, F.when(size <= settings.short_bytes, F.col("text")))
        .toDF("draw", "size", "text")
        .distinct()
        .orderBy("draw")
        .limit(settings.sample_rows)
        .toArrow()
    )
    mean_size = sample["size"].to_numpy().sum() / max(len(sample), 1)
    return sample["text"].drop_null().combine_chunks(), mean_size


def _compute_shard_bounds(
    texts: DataFrame, count: int, size: float, settings: StoreSettings
) -> np.ndarray:
    """Compute shard boundaries from the ``doc_id`` column alone, so no text is tokenized twice."""
    parallelism = min(task_slots(texts.sparkSession), size / _MIN_SHARD_BYTES)
    target_shards = max(
        size / settings.shard_bytes, count / _DOCUMENTS_PER_SHARD, parallelism
    )
    num_shards = min(math.ceil(target_shards), count, _MAX_SHARDS)
    if num_shards < 2:
        return np.zeros(0, np.int64)
    fractions = F.lit(",".join(str(i / num_shards) for i in range(1, num_shards)))
    fractions = F.split(fractions, ",").cast("array<double>")
    quantiles = F.percentile_approx(
        F.coalesce("doc_id", F.lit(_MAX_DOC_ID)), fractions, 10 * num_shards
    )
    return np.array(texts.agg(quantiles).first()[0], np.int64)


def _frames(shared: Broadcast, level: int, batches: Batches) -> Iterator[dict]:
    """Tokenize and compress each text. A ``doc_id`` spanning several shards is salted by ``tie``."""
    tokenizer_kwargs, dictionary, bounds = shared.value
    encoder = Encoder(TokenizerConfig(**tokenizer_kwargs))
    compressor = zstandard.ZstdCompressor(
        level,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    for batch in batches:
        for row_slice in text_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
            rows = batch[row_slice]
            payloads, doc_ids = encoder.encode(rows["text"]), rows["doc_id"].fill_null(
                _MAX_DOC_ID
            )
            low = np.searchsorted(bounds, doc_ids)
            high = np.searchsorted(bounds, doc_ids, side="right")
            yield {
                "shard": low
                + (rows["tie"].to_numpy() * (high - low + 1)).astype(np.int64),
                "doc_id": rows["doc_id"],
                "tie": rows["tie"],
                "n_tokens": [
                    len(payload) // encoder.id_type.itemsize for payload in payloads
                ],
                "frame": list(map(compressor.compress, payloads)),
            }


def _write_shard(
    folder: TaskFolder, file_header: bytes, batches: Batches
) -> Iterator[dict]:
    """Write one shard per task. Retries are idempotent: the name and content are deterministic."""
    batches = filter(len, batches)
    if (first_batch := next(batches, None)) is None:
        return
    name = f"shard-{first_batch['shard'][0].as_py():06d}.tokens"
    writer = ShardWriter(file_header)
    folder.write(name, writer.chunks(chain([first_batch], batches)))
    index = writer.index
    doc_ids = index["doc_id"][index["has_id"]].tolist() or [None]
    summary = (
        name,
        doc_ids[0],
        doc_ids[-1],
        len(index),
        int(index["n_tokens"].sum()),
        index_crc(index),
    )
    yield {
        column: [value]
        for column, value in zip(_SHARD_SCHEMA.names, summary, strict=True)
    }


def _texts(shared: Broadcast, batches: Batches) -> Iterator[dict]:
    decoder = Decoder(TokenizerConfig(*shared.value))
    for batch in batches:
        texts = decoder.decode(batch["ids"])
        yield {"doc_id": batch["doc_id"], "start": batch["start"], "text": texts}


def _document_schema(packed: bool) -> pa.Schema:
    int_fields = dict.fromkeys(["doc_id", "start", "n_tokens"], pa.int64())
    return pa.schema(
        int_fields | {"ids": pa.binary() if packed else pa.list_(pa.int32())}
    )


def _decode_entries(
    reader: ShardReader, entries: np.ndarray, shard_offset: int, packed: bool
) -> Iterator[dict]:
    for row_slice in batch_slices(entries["n_tokens"] + 1, _TOKENS_PER_BATCH):
        batch_entries = entries[row_slice]
        token_ids = reader.ids(batch_entries)
        if packed:
            values = [
                row.tobytes()
                for row in RaggedArray(token_ids.values.astype("<u4"), token_ids.bounds)
            ]
        else:
            values = pa.ListArray.from_arrays(
                token_ids.bounds, token_ids.values.astype(np.int32)
            )
        yield {
            "doc_id": pa.array(
                batch_entries["doc_id"].copy(), mask=~batch_entries["has_id"]
            ),
            "start": shard_offset + batch_entries["start"],
            "n_tokens": token_ids.sizes,
            "ids": values,
        }
