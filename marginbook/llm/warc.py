"""Write web pages to WARC archives, and read archives of any size in parallel.

Each record is a separate gzip member, so an archive is splittable at any offset without an index.
Each task scans its byte range for the gzip magic number, validates a candidate by decoding it, and
reads the records that start within the range.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.llm.frames import (
    Batches,
    map_batches,
    batch_rows,
    text_slices,
    sanitize_text,
)
from marginbook.llm.warc_format import (
    ArchiveReader,
    WarcRecord,
    member,
    build_message,
    payload_digest,
    parse_message,
)
from marginbook.operators.totals import with_group_aggregates
from marginbook.sources.listing import list_files
from marginbook.storage.folder import Folder
from marginbook.storage.scratch import materialize
from marginbook.storage.task_files import TaskFolder, staged

# Extension fields for a record's page id and the id of the page that a revisit refers to.
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"

_SUFFIX = ".warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INVALID_URI_CHARS = re.compile(r"[\s\x00-\x1f\x7f]")
_BYTES_PER_TASK = 64 * 2**20

_HEADER_MAP_TYPE = pa.map_(pa.string(), pa.string())
_ARCHIVE_SCHEMA = pa.schema({"path": pa.string(), "records": pa.int64()})
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "warc_fields": _HEADER_MAP_TYPE,
        "http_fields": _HEADER_MAP_TYPE,
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 6,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new or empty folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest page id is
    written as a response and the others as revisits that refer to it. Rows sharing the smallest id
    are all responses, and null ids sort last. Every record gets a unique record id, even for
    duplicate rows. Null html becomes an empty payload, and a missing URL becomes ``about:blank``.
    Payloads are never truncated, other columns are ignored, and empty input produces an empty
    folder. Returns each archive's ``path`` and number of ``records``.
    """
    folder = Folder.at(pages.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")

    payloads_df = pages.select(
        F.col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("content", F.sha2("payload", 256))
    keyed_df = payloads_df.withColumn(
        "name", F.struct("page_id", F.xxhash64("url").alias("url_hash"))
    )
    candidate_key = F.when(F.col("page_id").isNotNull(), F.col("name"))
    grouped_df = with_group_aggregates(
        keyed_df, ["content"], ["page_id", "url"], first=(F.min, candidate_key)
    )
    is_first = F.col("page_id").eqNullSafe(F.col("first.page_id"))
    is_revisit = ~is_first & (F.length("payload") >= min_revisit_bytes)
    records_df = grouped_df.withColumn("refers_to", F.when(is_revisit, F.col("first")))

    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    sorted_df = records_df.sortWithinPartitions("page_id", "content", "url")
    with staged(folder) as target:
        folder.create()
        archives_df = map_batches(
            sorted_df, partial(_write_archive, target, date, level), _ARCHIVE_SCHEMA
        )
        return materialize(archives_df, "archives")


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = 4 * 2**20
) -> DataFrame:
    """Read every ``.warc.gz`` file under a folder, returning one row per record.

    Header fields are returned as maps with lowercase keys. ``payload`` is the record block without
    its HTTP header, and ``payload_digest`` is computed from it; revisits use their declared digest.
    A corrupt archive fails the job with its name and byte offset instead of silently losing records.
    """
    folder = Folder.at(spark, path)
    files_df = list_files(folder).where(
        F.col("path").endswith(_SUFFIX) & (F.col("size") > 0)
    )
    (total_bytes,) = files_df.agg(F.sum("size")).first()
    num_partitions = max(
        spark.sparkContext.defaultParallelism, (total_bytes or 0) // _BYTES_PER_TASK
    )
    range_starts = F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes))
    ranges_df = files_df.select(
        "path", F.explode(range_starts).alias("start")
    ).repartition(num_partitions)
    return map_batches(
        ranges_df,
        partial(_read_ranges, TaskFolder.of(folder), range_bytes),
        _RECORD_SCHEMA,
    )


def _write_archive(
    folder: TaskFolder, date: str, level: int, batches: Batches
) -> Iterator[dict]:
    """Write one archive per task. Retries are idempotent: the name and content are deterministic."""
    batch_sizes = []

    def iter_pages() -> Iterator[dict]:
        for batch in batches:
            batch_sizes.append(len(batch))
            for row_slice in text_slices(batch["payload"]):
                yield from batch[row_slice].to_pylist()

    records = (
        _encode_page_record(page, copy_no, date, level)
        for _, duplicates in groupby(
            iter_pages(), lambda page: (page["name"], page["content"])
        )
        for copy_no, page in enumerate(duplicates)
    )
    if first_record := next(records, None):
        name = f"pages-{TaskContext.get().partitionId():06d}{_SUFFIX}"
        folder.write(name, chain([first_record], records))
        yield {"path": [name], "records": [sum(batch_sizes)]}


def _encode_page_record(page: dict, copy_no: int, date: str, level: int) -> bytes:
    def make_record_id(page_key: dict, copy_index: int) -> str:
        record_key = f"{page_key['page_id']}/{page_key['url_hash']}/{page['content']}/{copy_index}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, record_key).urn}>"

    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    url = _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), page["url"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["name"], copy_no),
        "WARC-Date": date,
        "WARC-Target-URI": url or "about:blank",
        "WARC-Payload-Digest": payload_digest(payload),
        PAGE_ID: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = make_record_id(page["refers_to"], 0)
        fields[REFERS_TO_PAGE_ID] = page["refers_to"]["page_id"]
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = build_message(
        "HTTP/1.1 200 OK", http_fields, b"" if is_revisit else payload
    )
    return member(fields, block, level)


def _read_ranges(
    folder: TaskFolder, range_bytes: int, batches: Batches
) -> Iterator[dict]:
    def iter_rows() -> Iterator[tuple]:
        for byte_range in chain.from_iterable(batch.to_pylist() for batch in batches):
            name = byte_range["path"]
            start = byte_range["start"]
            with folder.open(name) as file:
                for record in ArchiveReader(file, name).records(
                    start, start + range_bytes
                ):
                    yield _record_to_row(name, record)

    return batch_rows(iter_rows(), _RECORD_SCHEMA, "payload")


def _record_to_row(archive: str, record: WarcRecord) -> tuple:
    fields = record.fields
    http_fields = {}
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        http_fields, payload = parse_message(record.block)
    record_type = fields.get("warc-type")
    url = fields.get("warc-target-uri")
    digest = (
        fields.get("warc-payload-digest")
        if record_type == "revisit"
        else payload_digest(payload)
    )
    length = record.end - record.offset
    return (
        archive,
        record.offset,
        length,
        record_type,
        url,
        fields,
        http_fields,
        payload,
        digest,
    )
