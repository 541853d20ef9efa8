import base64
import gzip
import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest

from marginbook.llm.warc import read_archives, write_archives
from marginbook.llm.warc_format import ArchiveReader, CorruptArchiveError, member
from tests.llm.support import EDGE_CASE_TEXTS, collect_rows, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def read_blocks_by_range(content, range_bytes):
    reader = ArchiveReader(pa.BufferReader(content), "test")
    starts = range(0, len(content), range_bytes)
    return [
        record.block
        for start in starts
        for record in reader.records(start, start + range_bytes)
    ]


@pytest.mark.parametrize("range_bytes", [1, 2, 61, 500, 10**6])
def test_ranges_of_any_size_yield_each_record_once(range_bytes):
    nested = member({"WARC-Type": "resource"}, b"inner", 6) * 3
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 9,
        gzip.compress(b"not a record"),
        nested,
        b"a\r\n\r\nb",
    ]
    content = b"".join(member({}, block, level) for level in (0, 6) for block in blocks)
    assert read_blocks_by_range(content, range_bytes) == blocks * 2


def test_nested_archive_is_not_parsed_as_records():
    rng = random.Random(0)
    inner = b"".join(member({}, rng.randbytes(3000), 6) for _ in range(100))
    blocks = [b"first", inner, b"last"]
    assert (
        read_blocks_by_range(b"".join(member({}, block, 0) for block in blocks), 20_000)
        == blocks
    )


@pytest.mark.parametrize("range_bytes", [50, 10**6])
def test_corrupt_archive_raises_for_any_range_size(range_bytes):
    # Deliberately corrupted archives.
    valid = member({}, b"block", 6)
    bad_crc = valid[:-6] + bytes([valid[-6] ^ 1]) + valid[-5:]
    single_member = gzip.compress(gzip.decompress(valid * 3))
    for content in (
        valid * 4 + bad_crc + valid,
        valid * 4 + valid[:-3],
        b"junk" + valid,
        single_member,
    ):
        with pytest.raises(CorruptArchiveError):
            read_blocks_by_range(content, range_bytes)


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    rng = random.Random(1)
    bodies = [
        *EDGE_CASE_TEXTS,
        "WARC/1.1\r\n\r\n",
        *(rng.randbytes(400).hex() for _ in range(30)),
    ]
    pages = [
        (n, f"http://example.com/{n}", html)
        for n, html in enumerate(bodies + ["<hot>"] * 40)
    ]
    pages += [
        (-1, None, "x"),
        (None, "http://a/ b\r\nWARC-Type: forged", "<hot>"),
        pages[9],
    ]
    written_df = write_archives(
        with_conflicting_columns(spark.createDataFrame(pages, PAGES_SCHEMA)),
        str(tmp_path),
        2,
    )
    assert sum(row.records for row in written_df.collect()) == len(pages)
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert (
        decompressed.count(b"\r\nWARC-Type: ") == len(pages)
        and decompressed.count(b"<hot>") == 1
    )

    records = collect_rows(read_archives(spark, str(tmp_path), range_bytes=700))
    headers = [dict(record["warc_fields"]) for record in records]
    payloads_by_id = {
        header["warc-record-id"]: record["payload"]
        for header, record in zip(headers, records)
    }
    assert len(payloads_by_id) == len(pages)
    restored = []
    for header, record in zip(headers, records):
        payload = payloads_by_id[header.get("warc-refers-to", header["warc-record-id"])]
        digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert record["payload_digest"] == header["warc-payload-digest"] == digest
        is_revisit = payload == b"<hot>" and header.get("warc-page-id") != str(
            len(bodies)
        )
        assert record["record_type"] == ("revisit" if is_revisit else "response")
        assert header.get("warc-refers-to-page-id") == (
            str(len(bodies)) if is_revisit else None
        )
        restored.append((header.get("warc-page-id", "None"), payload.decode()))
    assert Counter(restored) == Counter(
        (str(page_id), html or "") for page_id, _, html in pages
    )
    sanitized_urls = {"about:blank", "http://a/%20b%0D%0AWARC-Type:%20forged"}
    assert sanitized_urls < {record["url"] for record in records}
    with pytest.raises(FileExistsError):
        write_archives(spark.createDataFrame(pages, PAGES_SCHEMA), str(tmp_path))


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert (
        write_archives(
            spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "new")
        ).count()
        == 0
    )
    assert read_archives(spark, str(tmp_path / "new")).count() == 0
