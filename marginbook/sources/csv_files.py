"""Read collections of CSV files using per-file headers, tracking each record's source row.

A leading byte order mark is ignored, lines end in LF or CRLF and empty lines are skipped. The
first remaining line is the header, and later lines are records, numbered from 0. A record is
malformed if it has invalid quoting or more fields than the header, but it keeps its row number.
With the ``MULTILINE`` rule, a line break inside a quoted field does not end a record.
"""

from __future__ import annotations

import io
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginbook.functions.columns import evaluate_once
from marginbook.functions.csv_text import (
    BYTE_ORDER_MARK,
    SINGLE_LINE,
    RecordPatterns,
    field_at,
    split_fields,
    strip_byte_order_mark,
)
from marginbook.operators.hot_keys import HotKeys
from marginbook.session import task_slots
from marginbook.sources.byte_ranges import read_ranges
from marginbook.sources.listing import list_files
from marginbook.sources.record_cuts import cell_pieces, split_files_into_chunks
from marginbook.sources.tables import read_table
from marginbook.storage.folder import Folder
from marginbook.storage.scratch import materialize
from marginbook.storage.task_files import TaskFolder

_BYTES_PER_LINE = 80
_TYPICAL_HEADER_CHARS = 1024
_CHUNK_BYTES = 256 * 2**10
_RANGE_BYTES = 8 * 2**20


def header_position(name: Column | str) -> Column:
    """Return the 1-based position of the first ``name`` in the header, or 0 if it is absent."""
    return F.array_position("header", name)


def field(name: str) -> Column:
    """Return a record's field by header name, or null if it is empty or the column is missing."""
    return field_at("fields", header_position(name))


@dataclass(frozen=True)
class CsvFiles(ABC):
    """A collection of CSV files listed in a ``catalog`` DataFrame.

    The catalog has ``file_id``, ``file_name``, ``size`` in bytes, ``header`` (an array of column
    names, null if the file has no header) and any other file metadata, such as the owning account.
    """

    catalog: DataFrame

    @abstractmethod
    def _lines(self) -> DataFrame:
        """Return one row per record, with the ``files`` columns, ``source_row`` and ``line``."""

    def files(self) -> DataFrame:
        """Return one row of metadata per file."""
        return self.catalog

    def where(self, condition: Column) -> Self:
        return replace(self, catalog=self.catalog.where(condition))

    def named(self, file_name: str) -> Self:
        return self.where(F.col("file_name") == file_name)

    def only(self, files: DataFrame) -> Self:
        """Filter to the files whose ``file_id`` appears in ``files``."""
        return replace(self, catalog=self.catalog.join(files, "file_id", "left_semi"))

    def with_columns(self, **columns: Column) -> Self:
        """Add file metadata columns. The values are computed once per file, not per record."""
        return replace(self, catalog=self.catalog.withColumns(columns))

    def lines(self) -> DataFrame:
        """Return unparsed records, with the ``files`` columns, ``source_row`` and ``line``."""
        return self.where(F.col("header").isNotNull())._lines()

    def records(self) -> DataFrame:
        """Return parsed records, with the ``lines`` columns, ``fields`` and ``is_broken``."""
        fields = F.col("fields")
        return (
            self.lines()
            .withColumn("fields", split_fields("line"))
            .withColumn(
                "fields",
                evaluate_once(F.when(F.size(fields) <= F.size("header"), fields)),
            )
            .withColumn("is_broken", fields.isNull())
        )


@dataclass(frozen=True)
class CsvTable(CsvFiles):
    """CSV files stored in a table, one row per file."""

    rule: RecordPatterns
    piece_bytes: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        rule: RecordPatterns = SINGLE_LINE,
        piece_bytes: int = _CHUNK_BYTES,
    ) -> CsvTable:
        """Build from a DataFrame with a unique ``file_id`` and each file's text in ``content``."""
        content = F.col("content")
        header_from_prefix = rule.first(
            rule.whole(F.left(content, F.lit(_TYPICAL_HEADER_CHARS)))
        )
        catalog = (
            df.withColumn("size", F.coalesce(F.octet_length(content), F.lit(0)))
            .withColumn("content", strip_byte_order_mark(content))
            .withColumn("header", F.coalesce(header_from_prefix, rule.first(content)))
            .withColumn("header", evaluate_once(split_fields("header")))
        )
        return cls(catalog, rule, piece_bytes)

    def files(self) -> DataFrame:
        return self.catalog.drop("content")

    def _lines(self) -> DataFrame:
        metadata_cols = self.files().columns
        # Repartition large files by chunk so no single task has to split a whole file into lines.
        chunk_rows = F.inline(cell_pieces("content", self.rule, self.piece_bytes))
        chunks = self.catalog.select(*metadata_cols, chunk_rows).repartition(
            "file_id", "earlier"
        )
        return _number_records(chunks, metadata_cols, self.rule.split("piece"))


@dataclass(frozen=True)
class CsvFolder(CsvFiles):
    """CSV files on a file system, with a relative ``path`` and ``modified_at`` in the catalog.

    All files are listed, including empty and hidden ones. ``file_id`` is a hash of the path,
    modification time and size, so a replaced file is treated as new. Only the header of a ``.csv``
    file is read until its records are requested, and other files are never opened. Large files are
    read in parallel by multiple tasks.
    """

    root: TaskFolder
    rule: RecordPatterns
    range_bytes: int

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        path: str,
        *,
        subfolders: bool,
        rule: RecordPatterns = SINGLE_LINE,
        range_bytes: int = _RANGE_BYTES,
    ) -> CsvFolder:
        folder = Folder.at(spark, path)
        root = TaskFolder.of(folder)
        listing = list_files(folder, subfolders)
        with_header = listing.repartition(task_slots(spark)).mapInArrow(
            partial(_with_headers, root, rule),
            listing.withColumn("header", F.col("path")).schema,
        )
        metadata_exprs = {
            "file_id": F.xxhash64("path", "modified_at", "size"),
            "file_name": F.substring_index("path", "/", -1),
            "header": split_fields("header"),
        }
        catalog = materialize(with_header.withColumns(metadata_exprs), "catalog")
        return cls(catalog, root, rule, range_bytes)

    def _lines(self) -> DataFrame:
        start = F.col("start")
        content = F.col("content")
        metadata_cols = self.catalog.columns
        whole_file = {
            "start": F.lit(0),
            "end": F.col("size"),
            "earlier": F.lit(0).cast("long"),
        }
        large_files = self.catalog.where(F.col("size") > self.range_bytes)
        if large_files.count():
            chunk_ranges = split_files_into_chunks(
                large_files, self.root, self.rule, self.range_bytes
            )
            chunks = self.catalog.join(
                materialize(chunk_ranges, "pieces"), "file_id", "left"
            )
            chunks = chunks.withColumns(
                {name: F.coalesce(name, whole_file[name]) for name in whole_file}
            )
        else:
            chunks = self.catalog.withColumns(whole_file)
        text = F.when(start == 0, strip_byte_order_mark(content)).otherwise(content)
        return _number_records(
            read_ranges(chunks, self.root), metadata_cols, self.rule.split(text)
        )


def read_account_folders(
    spark: SparkSession,
    path: str,
    account_id: int = 0,
    rule: RecordPatterns = SINGLE_LINE,
) -> CsvFiles:
    """Read files under ``account_id=<number>/<folder>/<file_name>``, parsing metadata from paths.

    Files outside an account partition directory default to ``account_id``. A file's modification
    time is used as its ``uploaded_at``.
    """
    account_dir_pattern = r"\Aaccount_id=(-?[0-9]+)/"
    path_account_id = F.regexp_extract("path", account_dir_pattern, 1).try_cast("long")
    return CsvFolder.at(spark, path, subfolders=True, rule=rule).with_columns(
        account_id=F.coalesce(path_account_id, F.lit(account_id)),
        folder=F.regexp_replace("path", rf"{account_dir_pattern}|/?[^/]*\z", ""),
        uploaded_at=F.col("modified_at"),
    )


def read_files(spark: SparkSession, data_dir: str, name: str) -> CsvFiles:
    """Read CSV files from folder ``<data_dir>/<name>``, falling back to the table of that name."""
    folder = Folder.at(spark, data_dir) / name
    if folder.exists():
        return read_account_folders(spark, folder.path)
    return CsvTable.of(read_table(spark, data_dir, name))


def find_hot_files(catalog: DataFrame) -> HotKeys:
    """Find files with too many records for one task, estimating record counts from file size."""
    return HotKeys.weigh(catalog, F.col("size") / _BYTES_PER_LINE, "file_id")


def source_file_columns(df: DataFrame) -> list[str]:
    """Return the columns identifying a row's source file: ``file_id`` and, if present, ``path``."""
    return [name for name in ("file_id", "path") if name in df.columns]


def broken_records(records: DataFrame) -> DataFrame:
    """Return malformed records with their file, row number and raw text, so users can fix them."""
    return records.where("is_broken").select(
        *source_file_columns(records), "source_row", "line"
    )


def _number_records(
    chunks: DataFrame, metadata_cols: list[str], lines: Column
) -> DataFrame:
    """Explode chunks into records numbered from the ``earlier`` offset, dropping header rows."""
    source_row = (F.col("earlier") + F.col("line_no") - 1).alias("source_row")
    return (
        chunks.select(
            *metadata_cols, "earlier", F.posexplode(lines).alias("line_no", "line")
        )
        .select(*metadata_cols, source_row, "line")
        .where(F.col("source_row") >= 0)
    )


def _with_headers(
    folder: TaskFolder, rule: RecordPatterns, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    complete_pattern = re.compile(rule.finished.encode())
    bom = BYTE_ORDER_MARK.encode()

    def read_header(path: str) -> bytes | None:
        with io.BufferedReader(folder.open(path)) as stream:
            start, open_quote = len(bom) if stream.read(len(bom)) == bom else 0, b""
            stream.seek(start)
            for line in stream:
                if not open_quote and line in (b"\n", b"\r\n"):
                    start += len(line)
                elif complete_pattern.fullmatch(open_quote + line + b"\n"):
                    end = stream.tell()
                    stream.seek(start)
                    return re.sub(rb"\r?\n\Z", b"", stream.read(end - start))
                else:
                    open_quote = b'"'
        return None

    for batch in batches:
        paths = batch["path"].to_pylist()
        headers = [
            read_header(path) if path.endswith(".csv") else None for path in paths
        ]
        yield batch.append_column(
            "header", pa.array(headers, pa.binary()).view(pa.string())
        )
