"""DataFrame and Arrow batching helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from marginbook.llm.arrays import batch_slices, run_boundaries

Batches = Iterator[pa.RecordBatch]

# Process text in chunks of this size so that temporary arrays fit in the CPU cache.
_TEXT_SLICE_BYTES = 2**18
_BATCH_BYTES = 2**22
_BYTES_PER_ROW = 256


def sanitize_text(col_name: str = "text") -> Column:
    """Return the text column with nulls as empty strings and malformed UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def byte_sizes(texts: pa.Array) -> np.ndarray:
    return np.asarray(pc.binary_length(texts).fill_null(0))


def text_slices(texts: pa.Array, budget: int = _TEXT_SLICE_BYTES) -> Iterator[slice]:
    """Yield slices that cover about ``budget`` bytes each, without splitting any text."""
    return batch_slices(byte_sizes(texts) + _BYTES_PER_ROW, budget)


def iter_text_batches(texts: pa.Array) -> Iterator[pa.Array]:
    return (texts[chunk] for chunk in text_slices(texts))


def map_texts(
    make_mapper: Callable[[], Callable[[pa.Array], pa.Array]], return_type: pa.DataType
) -> Column:
    """Compute a value from each row's ``text`` with an Arrow UDF, without a shuffle.

    Each task calls ``make_mapper`` once to get a function that maps a batch of texts to values.
    """

    @F.arrow_udf(from_arrow_type(return_type))
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = make_mapper()
        for batch in batches:
            values = [
                mapper(texts).cast(return_type) for texts in iter_text_batches(batch)
            ]
            yield pa.chunked_array(values, return_type).combine_chunks()

    return compute(sanitize_text())


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields dicts of column name to values."""

    def compute(batches: Batches) -> Batches:
        for columns in func(batches):
            yield from pa.Table.from_pydict(columns, schema).to_batches()

    return df.mapInArrow(compute, from_arrow_schema(schema))


def batch_rows(
    rows: Iterable[tuple], schema: pa.Schema, payload_col: str
) -> Iterator[dict]:
    """Batch rows into column dicts, each with a few megabytes of ``payload_col`` data."""
    payload_idx = schema.get_field_index(payload_col)
    buffer = []
    buffered_bytes = 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row[payload_idx] or b"") + _BYTES_PER_ROW
        if buffered_bytes >= _BATCH_BYTES:
            yield dict(zip(schema.names, zip(*buffer, strict=True), strict=True))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield dict(zip(schema.names, zip(*buffer, strict=True), strict=True))


def rebatch_by_key(
    batches: Batches, key_col: str, payload_col: str, budget: int
) -> Iterator[pa.Table]:
    """Rebatch rows into tables of about ``budget`` payload bytes, without splitting any group.

    The input must be sorted by the integer column ``key_col``.
    """

    def split_batches(buffered_batches: list[pa.RecordBatch]) -> Iterator[pa.Table]:
        table = pa.Table.from_batches(buffered_batches)
        group_offsets = run_boundaries(table[key_col].to_numpy())
        group_bytes = np.add.reduceat(
            byte_sizes(table[payload_col]) + _BYTES_PER_ROW, group_offsets[:-1]
        )
        for chunk in batch_slices(group_bytes, budget):
            yield table[group_offsets[chunk.start] : group_offsets[chunk.stop]]

    pending = []
    for batch in filter(len, batches):
        last_group_start = run_boundaries(batch[key_col].to_numpy())[-2]
        if last_group_start:
            yield from split_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield from split_batches(pending)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
