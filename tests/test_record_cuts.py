"""Test that CSV records stay intact and ordered across any file split. All data is synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from marginbook.functions.csv_text import MULTILINE, SINGLE_LINE
from marginbook.functions.times import Period
from marginbook.sources.csv_files import CsvFolder, CsvTable
from marginbook.sources.record_cuts import cell_pieces
from tests.support import table

CSV_FRAGMENTS = [
    "a",
    "é🙂",
    ",",
    ",",
    '"',
    '""',
    "\n",
    "\n",
    "\r\n",
    "\r",
    "long text " * 4,
]


def reference_split_records(text, multiline):
    """Split CSV text into non-empty records by scanning one character at a time."""

    def find_closing_quote(pos):
        while (pos := text.find('"', pos + 1)) >= 0 and text[pos + 1 : pos + 2] == '"':
            pos += 1
        return pos

    text, records, start, pos = text.removeprefix("\ufeff"), [], 0, 0
    while pos < len(text):
        if multiline and text[pos] == '"' and (pos == start or text[pos - 1] == ","):
            pos = max(pos, find_closing_quote(pos))
        elif text[pos] == "\n":
            records.append(text[start:pos].removesuffix("\r"))
            start = pos + 1
        pos += 1
    return list(filter(None, [*records, text[start:]]))


def iter_csv_sources(spark, directory, texts, rule, split_bytes):
    for file_id, text in enumerate(texts):
        (directory / f"{file_id}.csv").write_bytes(text.encode())
    rows = [
        {"file_id": n, "file_name": f"{n}.csv", "content": t}
        for n, t in enumerate(texts)
    ]
    yield CsvFolder.at(
        spark, directory, subfolders=False, rule=rule, range_bytes=split_bytes
    )
    yield CsvTable.of(table(spark, "ledger_files", rows), rule, piece_bytes=split_bytes)


@pytest.mark.parametrize(
    ("rule", "size"), [(MULTILINE, 7), (MULTILINE, 90), (SINGLE_LINE, 16)]
)
def test_record_splitting_matches_reference_on_random_text(spark, tmp_path, rule, size):
    rng = random.Random(size)
    headers = ["h\n", "\ufeff\r\n\nh,i\r\n", '\ufeff"h"\n']
    texts = [
        rng.choice(headers) + "".join(rng.choices(CSV_FRAGMENTS, k=n * 2))
        for n in range(40)
    ]
    texts.append('h\n1\n"never closed\n2,""\n3')
    expected = {
        (f"{file_id}.csv", row_idx, line)
        for file_id, text in enumerate(texts)
        for row_idx, line in enumerate(
            reference_split_records(text, rule.spans_lines)[1:]
        )
    }
    for source in iter_csv_sources(spark, tmp_path, texts, rule, size):
        actual = source.records().select("file_name", "source_row", "line").collect()
        assert sorted(map(tuple, actual)) == sorted(expected)


def test_multiline_fields_and_headers_match_csv_module(spark, tmp_path):
    rng, buffer = random.Random(0), io.StringIO()
    rows = [["two\nlines", 'a "b"', "c"]]
    rows += [
        ["".join(rng.choices(CSV_FRAGMENTS, k=n % 9)) for _ in range(3)]
        for n in range(300)
    ]
    rows.insert(100, ["far\n" * 900, "", "x"])
    csv.writer(buffer).writerows(rows)
    for source in iter_csv_sources(
        spark, tmp_path, [buffer.getvalue()], MULTILINE, 200
    ):
        actual = sorted(
            source.records().select("source_row", "header", "fields").collect()
        )
        assert [actual[0].header, *(row.fields for row in actual)] == rows


def test_large_cell_is_split_into_bounded_contiguous_chunks(spark):
    content = F.repeat(
        F.lit("é,some more fields\n"), F.col("id").cast("int") + 2_000_000
    )
    content_df = spark.range(1).select(content.alias("content")).repartition(1)
    chunks_df = content_df.select(F.inline(cell_pieces("content", SINGLE_LINE, 2**18)))
    sizes = chunks_df.select("earlier", F.octet_length("piece")).collect()
    assert max(size for _, size in sizes) < 2**18 + 20
    assert [offset * 20 for offset, _ in sizes[1:]] == [
        offset * 20 + size for offset, size in sizes[:-1]
    ]
    assert sum(size for _, size in sizes) == 40_000_000
