"""Split large CSV text into record-aligned chunks before splitting it into lines.

Each chunk carries ``earlier``, the number of preceding records in its file (including the header),
so tasks can parse and number the records of one file in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginbook.functions.columns import evaluate_once, reusable, let_bind
from marginbook.functions.csv_text import RecordPatterns, strip_byte_order_mark
from marginbook.sources.byte_ranges import read_ranges
from marginbook.storage.task_files import TaskFolder


@reusable
def cell_pieces(column: str, rule: RecordPatterns, piece_bytes: int) -> Column:
    """Split a CSV text column into an array of chunks, as structs of ``earlier`` and ``piece``.

    Scans for record boundaries one byte window at a time. If a single record fills the window, the
    next scan is deferred until the window has doubled, which keeps the running time linear.
    """
    content = F.col(column)
    size = F.octet_length(column)
    zero_offset = F.lit(0).cast("long")

    def make_boundary(start: Column, row_offset: Column, step: Column) -> Column:
        return F.struct(
            start.alias("start"), row_offset.alias("earlier"), step.alias("step")
        )

    def make_chunk(row_offset: Column, text: Column) -> Column:
        return F.struct(row_offset.alias("earlier"), text.cast("string").alias("piece"))

    def split_into_chunks(data: Column) -> Column:
        def scan_window(boundaries: Column, step: Column) -> Column:
            last = F.element_at(boundaries, -1)
            window = F.substr(
                data, last["start"] + 1, step * piece_bytes - last["start"]
            )

            def append_boundary(complete_text: Column) -> Column:
                record_count = F.regexp_count(complete_text, F.lit(rule.record))
                boundary = make_boundary(
                    last["start"] + F.length(complete_text),
                    last["earlier"] + record_count,
                    step,
                )
                return F.when(complete_text == "", boundaries).otherwise(
                    F.concat(boundaries, F.array(boundary))
                )

            should_scan = F.bit_count(step - last["step"]) == 1
            return F.when(
                should_scan,
                let_bind(rule.whole(_decode_single_byte(window)), append_boundary),
            ).otherwise(boundaries)

        def slice_chunk(boundary: Column, next_boundary: Column) -> Column:
            length = F.coalesce(next_boundary["start"], size) - boundary["start"]
            return make_chunk(
                boundary["earlier"], F.substr(data, boundary["start"] + 1, length)
            )

        steps = F.sequence(F.lit(1), F.floor((size - 1) / piece_bytes).cast("int"))
        return let_bind(
            F.aggregate(
                steps,
                F.array(make_boundary(F.lit(0), zero_offset, F.lit(0))),
                scan_window,
            ),
            lambda boundaries: F.transform(
                boundaries, lambda x, i: slice_chunk(x, F.get(boundaries, i + 1))
            ),
        )

    single_chunk = F.array(make_chunk(zero_offset, content))
    return F.when(
        size > piece_bytes, let_bind(content.cast("binary"), split_into_chunks)
    ).otherwise(single_chunk)


def split_files_into_chunks(
    files: DataFrame, root: TaskFolder, rule: RecordPatterns, range_bytes: int
) -> DataFrame:
    """Return the ``file_id``, ``start``, ``end`` and ``earlier`` of each record-aligned chunk.

    ``files`` must have ``file_id``, ``path`` and ``size``. Tasks read line-aligned byte ranges,
    count the records that end in each and locate the last record boundary. A chunk runs from that
    boundary to the last boundary of the next range that contains one.
    """
    start, size = F.col("start"), F.col("size")
    starts = F.explode(F.sequence(F.lit(0), size - 1, F.lit(range_bytes))).alias(
        "start"
    )
    is_last = start + range_bytes >= size
    # The last chunk ends at EOF, so the last range does not need to be read here.
    end = F.when(is_last, start).otherwise(start + range_bytes)
    ranges = read_ranges(
        files.select("file_id", "path", size, starts).withColumn("end", end), root
    )
    text = F.when(start == 0, strip_byte_order_mark(F.col("content"))).otherwise(
        F.col("content")
    )
    scanned = _scan_ranges(
        ranges.withColumn(
            "text", evaluate_once(_decode_single_byte(text.cast("binary")))
        ),
        rule,
    )

    preceding_window = (
        Window.partitionBy("file_id")
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunks = scanned.select(
        "file_id",
        F.zeroifnull(F.max("found.boundary").over(preceding_window)),
        F.when(is_last, size).otherwise(F.col("found.boundary")),
        F.zeroifnull(F.sum("found.records").over(preceding_window)),
    )
    return chunks.toDF("file_id", "start", "end", "earlier").where(start < F.col("end"))


def _scan_ranges(ranges: DataFrame, rule: RecordPatterns) -> DataFrame:
    """Scan each range's ``text`` into ``found``, with its last record boundary and record count.

    With multiline records, a task cannot tell whether its range starts inside a quoted field. Each
    range is scanned under both assumptions, and quote parity is then propagated across ranges. If
    both scans end in the same quote state, as can happen with a stray quote, the parity resets.
    """

    def scan(text: Column) -> Column:
        def summarize(complete_text: Column) -> Column:
            trailing_bytes = F.length(text) - F.length(complete_text)
            return F.struct(
                F.when(complete_text != "", F.col("stop") - trailing_bytes).alias(
                    "boundary"
                ),
                F.regexp_count(complete_text, F.lit(rule.record)).alias("records"),
                (trailing_bytes > 0).cast("int").alias("ends_inside"),
            )

        return let_bind(rule.whole(text), summarize)

    range_cols = ("file_id", "start", "size")
    unquoted_scan = scan(F.col("text"))
    if not rule.spans_lines:
        return ranges.select(*range_cols, unquoted_scan.alias("found"))
    quoted_scan = scan(F.concat(F.lit('"'), "text"))
    file_window = Window.partitionBy("file_id").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    parity_flips = F.col("flips")
    resets_parity = F.col("outside.ends_inside") == F.col("inside.ends_inside")
    starts_in_quotes = (
        parity_flips
        - F.zeroifnull(
            F.max(F.when(resets_parity, parity_flips)).over(preceding_window)
        )
    ) % 2 == 1
    return (
        ranges.select(
            *range_cols, unquoted_scan.alias("outside"), quoted_scan.alias("inside")
        )
        .withColumn(
            "flips", F.zeroifnull(F.sum("outside.ends_inside").over(preceding_window))
        )
        .withColumn(
            "found",
            F.when(starts_in_quotes, F.col("inside")).otherwise(F.col("outside")),
        )
    )


def _decode_single_byte(data: Column) -> Column:
    """Decode one character per byte, so string lengths equal byte counts for any input encoding."""
    return F.decode(data, "ISO-8859-1")
