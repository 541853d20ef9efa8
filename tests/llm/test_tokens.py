"""Tests for tokenization and the token store. All file corruption is injected by the tests."""

import json
import os
import random
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from marginbook.llm import queries, token_shard
from marginbook.llm.frames import byte_sizes
from marginbook.llm.token_ids import Encoder, TokenizerConfig
from marginbook.llm.token_store import (
    DICTIONARY_FILE,
    METADATA_FILE,
    StoreSettings,
    TokenStore,
    write_tokens,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    collect_rows,
    with_conflicting_columns,
    random_words,
)

SMALL_SHARDS = StoreSettings(shard_bytes=20_000)
TEXT_FRAGMENTS = [
    *" " * 4,
    *"\n\t\r\x1c\x85\xa0\u180e\u2003\u2028\u3000aZé1.'🙂à…中",
    "'s",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text()


@pytest.fixture(scope="module")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of the tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return TokenizerConfig.from_file(tokenizer_dir / queries.TOKENIZER_FILE, end_id=0)


@pytest.fixture(scope="module")
def plain(vocabulary):
    return reference_encoder(vocabulary)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


def reference_encoder(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.encode_special_tokens = vocabulary.specials_are_text
    eos_ids = [] if vocabulary.end_id is None else [vocabulary.end_id]
    return (
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
        + eos_ids
    )


def encode_texts(encoder, texts):
    payloads = encoder.encode(pa.array(texts, pa.string()))
    return [np.frombuffer(payload, encoder.id_type).tolist() for payload in payloads]


@settings(max_examples=1500, deadline=None)
@given(st.lists(TEXTS, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(encoder, plain, texts):
    assert encode_texts(encoder, texts) == list(map(plain, texts))


def test_word_is_encoded_once_regardless_of_following_text(vocabulary, plain):
    encoder = Encoder(vocabulary)
    texts = ["So café, café. café.\nSo café\n\nSo café"]
    with mock.patch.object(encoder, "_ids", wraps=encoder._ids) as ids_spy:
        assert encode_texts(encoder, texts) == list(map(plain, texts))
    pieces = [piece for call in ids_spy.call_args_list for piece in call.args[0]]
    assert sorted(pieces) == ["\n", " café", " café\n", ",", ".", "So"]


@pytest.mark.parametrize(
    ("name", "end_id", "specials_are_text", "width"),
    [("word_bpe_49k.json", None, False, 2), ("byte_bpe_50k.json", 70_000, True, 4)],
)
def test_other_tokenizer_configs_match_reference(
    tokenizer_dir, name, end_id, specials_are_text, width
):
    vocabulary = TokenizerConfig.from_file(
        tokenizer_dir / name, end_id, specials_are_text
    )
    texts = [*EDGE_CASE_TEXTS, "Two  Words <|endoftext|> more"]
    encoder = Encoder(vocabulary)
    assert encode_texts(encoder, texts) == list(
        map(reference_encoder(vocabulary), texts)
    )
    assert encoder.id_type.itemsize == width


def test_edge_case_rows_round_trip_in_order(spark, tmp_path, vocabulary, plain):
    rng = random.Random(0)
    rows = [(rng.randrange(-(2**63), 2**63), random_text(rng, 40)) for _ in range(200)]
    rows += [(doc_id, random_text(rng, 9)) for doc_id in [7, None] * 100]
    rows += [*enumerate(EDGE_CASE_TEXTS), rows[0], rows[0], (-(2**63), "first")]
    docs = with_conflicting_columns(
        documents(spark, rows, "shard", "tie", "frame", "size")
    )
    store = write_tokens(docs, tmp_path, vocabulary, SMALL_SHARDS)
    stored = sorted(
        collect_rows(store.read(tokens_per_task=9_000)), key=lambda row: row["start"]
    )

    expected = Counter((doc_id, *plain(text)) for doc_id, text in rows)
    assert Counter((row["doc_id"], *row["ids"]) for row in stored) == expected
    doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row["doc_id"] for row in stored] == doc_ids + [None] * 100
    assert all(row["n_tokens"] == len(row["ids"]) for row in stored)
    starts = accumulate((row["n_tokens"] for row in stored[:-1]), initial=0)
    assert [row["start"] for row in stored] == list(starts)
    assert max(shard["documents"] for shard in store.record["shards"]) < 100

    lookup_ids = [7, 7, None, 12345, rows[0][0], rows[5][0]]
    fetched = collect_rows(
        store.fetch(documents(spark, [(doc_id,) for doc_id in lookup_ids]))
    )
    expected = [
        row
        for row in stored
        if row["doc_id"] is not None and row["doc_id"] in lookup_ids
    ]
    assert sorted(fetched, key=lambda row: row["start"]) == expected


def test_dictionary_improves_compression_of_short_documents(vocabulary, encoder):
    rng = random.Random(1)
    common_words = random_words(rng, 300)
    payloads = encoder.encode(
        pa.array(" ".join(rng.choices(common_words, k=25)) for _ in range(2000))
    )
    trained_dict = zstandard.ZstdCompressionDict(
        token_shard.train_dictionary(payloads[:1500], 2**15, 3)
    )
    size_without_dict, size_with_dict = (
        sum(
            len(zstandard.ZstdCompressor(3, dictionary).compress(payload))
            for payload in payloads[1500:]
        )
        for dictionary in (None, trained_dict)
    )
    assert trained_dict.dict_id() and size_with_dict < 0.6 * size_without_dict


def test_corruption_is_detected_and_intact_documents_stay_readable(
    spark, tmp_path, vocabulary, plain
):
    store = write_tokens(
        documents(spark, [(1, "one " * 9), (2, "two")]), tmp_path, vocabulary
    )
    (shard,) = tmp_path.glob("*.tokens")
    content = bytearray(shard.read_bytes())
    content[50] ^= 1
    shard.write_bytes(content)
    assert store.fetch(documents(spark, [(2,)])).first().ids == plain("two")
    with pytest.raises(PySparkException, match="damaged document"):
        store.read().collect()

    content[20] ^= 1
    shard.write_bytes(content)
    with pytest.raises(PySparkException, match="no token shard of this dictionary"):
        store.read().collect()
    (tmp_path / DICTIONARY_FILE).write_bytes(b"another")
    with pytest.raises(ValueError, match="not the one that was written"):
        TokenStore(spark, tmp_path)


def test_decoded_texts_match_input(spark, tmp_path, vocabulary):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a<|endoftext|>"]),
        *[(20, "twice")] * 2,
        (None, "no id"),
    ]
    store = write_tokens(documents(spark, rows), tmp_path, vocabulary, SMALL_SHARDS)
    decoded_rows = store.texts(vocabulary).toArrow().sort_by("start").to_pylist()
    assert [(row["doc_id"], row["text"]) for row in decoded_rows] == [
        (i, t or "") for i, t in rows
    ]
    assert (
        store.texts(vocabulary, documents(spark, [(5,)])).first().text
        == EDGE_CASE_TEXTS[5]
    )
    assert not store.damage().collect()
    with pytest.raises(ValueError, match="another tokenizer"):
        store.texts(TokenizerConfig("{}"))


def test_integrity_check_reports_all_corruption_types_in_one_pass(
    spark, tmp_path, vocabulary
):
    docs = documents(spark, [(i, f"text {i} " * 60) for i in range(240)])
    store = write_tokens(docs, tmp_path, vocabulary, SMALL_SHARDS)
    shards = store.record["shards"]
    paths = [tmp_path / shard["name"] for shard in shards]
    first_frame_offset = 55
    last_id_offset = -8 - token_shard.INDEX_ENTRY_DTYPE.itemsize
    for path, offset in zip(paths, (first_frame_offset, last_id_offset)):
        content = bytearray(path.read_bytes())
        content[offset] ^= 1
        path.write_bytes(content)
    paths[2].write_bytes(paths[2].read_bytes()[:-5])
    paths[3].write_bytes(b"")
    paths[4].unlink()

    def expected_shard_error(shard, error_type):
        return (
            shard["name"],
            error_type,
            shard["first_id"],
            shard["last_id"],
            shard["documents"],
        )

    assert len(shards) > 5
    assert sorted(map(tuple, store.damage().collect())) == [
        (shards[0]["name"], "frame", 0, 0, 1),
        *(expected_shard_error(shard, "unusable") for shard in shards[1:4]),
        expected_shard_error(shards[4], "missing"),
    ]


def test_task_retry_leaves_no_orphan_files(spark, tmp_path, vocabulary, monkeypatch):
    def fail_first_attempt(frames):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")
        return byte_sizes(frames)

    monkeypatch.setattr(token_shard, "byte_sizes", fail_first_attempt)
    docs = documents(spark, [(i, "some text " * 50) for i in range(120)])
    assert write_tokens(docs, tmp_path, vocabulary, SMALL_SHARDS).read().count() == 120
    shard_names = {
        shard["name"]
        for shard in json.loads((tmp_path / METADATA_FILE).read_text())["shards"]
    }
    files = {path.name for path in tmp_path.rglob("*") if path.suffix != ".crc"}
    assert files == {DICTIONARY_FILE, METADATA_FILE, *shard_names}


def test_empty_input_creates_empty_store_that_is_not_overwritten(
    spark, tmp_path, vocabulary
):
    with pytest.raises(FileNotFoundError, match="no finished token store"):
        TokenStore(spark, tmp_path)
    store = write_tokens(documents(spark, []), tmp_path, vocabulary)
    assert store.read().count() == store.fetch(documents(spark, [(1,)])).count() == 0
    assert store.damage().count() == store.texts(vocabulary).count() == 0
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, []), tmp_path, vocabulary)


def test_stored_sample_documents_match_reference_tokens(spark, data_root, plain):
    table = pq.read_table(data_root / "sf0.01/documents.parquet").sort_by("doc_id")
    expected, start = [], 0
    for row in table.to_pylist():
        ids = np.array(plain(row["text"]), "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    stored = queries.write_and_list_tokens(spark, str(data_root / "sf0.01"))
    assert sorted(map(tuple, stored.collect())) == expected


class CountingFile:
    """In-memory shard file of one-byte frames that tracks the number of bytes read."""

    def __init__(self, doc_ids):
        token_counts = np.ones(len(doc_ids), np.int64)
        frames = pa.repeat(pa.scalar(b"x"), len(token_counts))
        columns = {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "n_tokens": token_counts,
            "frame": frames,
        }
        writer = token_shard.ShardWriter(token_shard.header(b"dictionary"))
        self.content = b"".join(writer.chunks([pa.record_batch(columns)]))
        self.bytes_read = 0
        self.reader = token_shard.ShardReader(
            self, "shard", b"dictionary", np.dtype("<u2")
        )

    def size(self):
        return len(self.content)

    def read_at(self, size, offset):
        self.bytes_read += size
        return self.content[offset : offset + size]


DOC_IDS = st.integers(-9, 9) | st.sampled_from([-(2**63), 2**63 - 1])


@settings(max_examples=300, deadline=None)
@given(
    st.lists(DOC_IDS, min_size=1, max_size=80),
    st.integers(0, 60),
    st.sets(DOC_IDS, max_size=5),
)
def test_index_binary_search_matches_linear_scan(doc_ids, num_null_ids, lookup_ids):
    doc_ids = sorted(doc_ids) + [None] * num_null_ids
    with mock.patch.object(token_shard, "_PAGE_ENTRIES", 1):
        entries = CountingFile(doc_ids).reader.find(
            np.array(sorted(lookup_ids), np.int64)
        )
    assert entries["start"].tolist() == [
        i for i, doc_id in enumerate(doc_ids) if doc_id in lookup_ids
    ]


def test_point_lookup_in_large_shard_reads_one_index_page():
    file = CountingFile(np.arange(10**6) * 3)
    assert file.reader.find(np.array([2_100_000]))["start"].tolist() == [700_000]
    assert file.bytes_read < 70_000 and file.size() > 33 * 10**6
