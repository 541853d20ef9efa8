"""The manifest's byte-range index for each file, and range pruning by period.

A file is indexed as ranges of whole records. Each has a checksum, its min and max date, its count
of undated records and, in an audit table, its min and max block. Ranges grow with the file, so a
small ledger gets a fine-grained index while the index of a huge one stays compact.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.functions.columns import evaluate_once, reusable

MIN_RANGE_BYTES = 8 * 2**10
_MAX_RANGE_BYTES = 4 * 2**20
# Target size of a range, as a fraction of the bytes written so far.
_RANGE_GROWTH_RATE = 1 / 32
_BOUND_SENTINEL = 2**62

RANGE_TYPE = pa.struct(
    dict.fromkeys(["start", "end", "first_row", "crc", "rows", "undated"], pa.int64())
    | dict.fromkeys(["first_date", "last_date"], pa.date32())
    | dict.fromkeys(["first_block", "last_block"], pa.int64())
)


class ZoneMap(NamedTuple):
    """Record counts and min/max stats. If all dates or blocks are null, their min exceeds max."""

    rows: int
    undated: int
    first_date: int
    last_date: int
    first_block: int
    last_block: int

    @classmethod
    def of_runs(
        cls, lines: pa.RecordBatch, slice_starts: np.ndarray
    ) -> Iterator[ZoneMap]:
        """Compute a zone map for each slice from the ``text``, ``day`` and ``block`` columns."""
        is_record = np.asarray(lines["text"].is_valid())
        is_undated = is_record & np.asarray(lines["day"].is_null())
        columns = [
            np.add.reduceat(is_record, slice_starts),
            np.add.reduceat(is_undated, slice_starts),
        ]
        for values in (lines["day"], lines["block"]):
            columns.append(
                np.minimum.reduceat(
                    values.fill_null(_BOUND_SENTINEL).to_numpy(), slice_starts
                )
            )
            columns.append(
                np.maximum.reduceat(
                    values.fill_null(-_BOUND_SENTINEL).to_numpy(), slice_starts
                )
            )
        return map(cls._make, np.column_stack(columns).tolist())

    def merged(self, other: ZoneMap) -> ZoneMap:
        reducers = (sum, sum, min, max, min, max)
        return ZoneMap(
            *(
                reducer(values)
                for reducer, *values in zip(reducers, self, other, strict=True)
            )
        )


class RangeIndexBuilder:
    """Builds a file's range index incrementally as records are written after the header."""

    def __init__(self, header_bytes: int):
        self.size, self.row_count = header_bytes, 0
        self._starts: list[tuple[int, int]] = []
        self._zones: list[ZoneMap] = []
        self._crcs: list[int] = []

    def add(self, content: bytes, zone: ZoneMap) -> None:
        if not content:
            return
        target_bytes = min(
            max(self.size * _RANGE_GROWTH_RATE, MIN_RANGE_BYTES / 2), _MAX_RANGE_BYTES
        )
        if self._starts and self.size - self._starts[-1][0] < target_bytes:
            self._zones[-1] = self._zones[-1].merged(zone)
            self._crcs[-1] = zlib.crc32(content, self._crcs[-1])
        else:
            self._starts.append((self.size, self.row_count))
            self._zones.append(zone)
            self._crcs.append(zlib.crc32(content))
        self.size, self.row_count = self.size + len(content), self.row_count + zone.rows

    def listed(self) -> list[tuple]:
        """Return the ranges as tuples matching ``RANGE_TYPE``."""

        def bounds_or_null(low: int, high: int) -> tuple:
            return (low, high) if low <= high else (None, None)

        ends = [start for start, _ in self._starts[1:]] + [self.size]
        return [
            (
                start,
                end,
                first_row,
                crc,
                zone.rows,
                zone.undated,
                *bounds_or_null(*zone[2:4]),
                *bounds_or_null(*zone[4:]),
            )
            for (start, first_row), end, crc, zone in zip(
                self._starts, ends, self._crcs, self._zones
            )
        ]


def shift_ranges(offset: Column, rows: Column) -> Column:
    """Shift a part's ``ranges`` by the bytes and records that precede it in the combined file."""

    def shift_range(byte_range: Column) -> Column:
        shifts = {"start": offset, "end": offset, "first_row": rows}
        shifted = {name: byte_range[name] + delta for name, delta in shifts.items()}
        return F.struct(
            *(
                shifted.get(name, byte_range[name]).alias(name)
                for name in RANGE_TYPE.names
            )
        )

    return F.transform("ranges", shift_range)


def with_needed_ranges(files: DataFrame, start: Column, end: Column) -> DataFrame:
    """Add ``needed``: the ``ranges`` required to slice a file from start to end date, inclusive.

    Slicing keeps undated records, so their ranges are needed for any period. The exception is an
    audit table, whose undated records are separators: those outside the blocks that have a fill in
    the period are trimmed anyway.
    """

    def may_be_in_period(byte_range: Column) -> Column:
        # A date whose year is not written with four digits is read back as null.
        is_unparseable = (F.year(byte_range["first_date"]) < 1) | (
            F.year(byte_range["last_date"]) > 9999
        )
        return (byte_range["first_date"] <= end) & (
            byte_range["last_date"] >= start
        ) | is_unparseable

    def is_needed(byte_range: Column) -> Column:
        first = byte_range["first_block"]
        last = byte_range["last_block"]
        may_overlap_blocks = first.isNull() | (first <= F.col("_blocks.high")) & (
            last >= F.col("_blocks.low")
        )
        return (
            may_be_in_period(byte_range)
            | (byte_range["undated"] > 0) & may_overlap_blocks
        )

    period_ranges = F.filter("ranges", may_be_in_period)
    low = F.array_min(period_ranges["first_block"])
    high = F.array_max(period_ranges["last_block"])
    with_bounds = files.withColumn(
        "_blocks", evaluate_once(F.struct(low.alias("low"), high.alias("high")))
    )
    return with_bounds.withColumn("needed", F.filter("ranges", is_needed)).drop(
        "_blocks"
    )


def sum_range_counts(ranges: Column | str, count_field: str) -> Column:
    return F.aggregate(
        ranges,
        F.lit(0).cast("long"),
        lambda acc, byte_range: acc + byte_range[count_field],
    )


@reusable
def stretches() -> Column:
    """Coalesce adjacent ``ranges`` so that a few megabytes can be fetched in one read."""

    def is_boundary(left: Column, right: Column) -> Column:
        buckets = [
            F.floor(byte_range["start"] / _MAX_RANGE_BYTES)
            for byte_range in (left, right)
        ]
        return ~(
            (left["end"] == right["start"]) & (buckets[0] == buckets[1])
        ).eqNullSafe(True)

    def merge_ranges(first: Column, last: Column) -> Column:
        sources = {"start": first, "end": last, "first_row": first}
        return F.struct(
            *(byte_range[name].alias(name) for name, byte_range in sources.items())
        )

    first_ranges = F.filter(
        "ranges", lambda byte_range, i: is_boundary(F.get("ranges", i - 1), byte_range)
    )
    last_ranges = F.filter(
        "ranges", lambda byte_range, i: is_boundary(byte_range, F.get("ranges", i + 1))
    )
    return F.zip_with(first_ranges, last_ranges, merge_ranges)
