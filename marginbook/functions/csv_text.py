"""Column expressions for parsing and formatting CSV records.

Each uploaded file has its own header, so Spark's CSV reader is unsuitable: it applies one schema to
all files and silently repairs malformed quoting. Records are split into arrays instead.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    NumericType,
    TimestampType,
)

from marginbook.functions.columns import as_column, reusable
from marginbook.functions.money import MONEY_TYPE, format_decimal
from marginbook.functions.times import time_text

# Possessive quantifiers keep matching linear and avoid recursion on very long fields.
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'(?:{_QUOTED_FIELD}|[^",]*+)'
_VALID_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_NEEDS_QUOTES = r'[",\r\n]'
# Only a leading quote opens a quoted field, so a stray quote corrupts only its own record.
_LENIENT_FIELD = rf"(?:{_QUOTED_FIELD})?+(?:[^,\r\n]++|\r(?!\n))*+"
_COMPLETE_FIELD = rf'(?:{_QUOTED_FIELD}|(?!"))[^,\n]*+'

BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class RecordPatterns:
    """Record boundary regexes: ``record`` matches one record, ``finished`` all complete ones."""

    record: str
    finished: str
    spans_lines: bool

    def split(self, text: Column | str) -> Column:
        """Split text into records, dropping line terminators and empty lines."""
        return F.regexp_extract_all(text, F.lit(self.record), 0)

    def first(self, text: Column | str) -> Column:
        return F.regexp_substr(text, F.lit(self.record))

    def whole(self, text: Column | str) -> Column:
        """Return the prefix through the last newline that ends a record, whatever text follows."""
        return F.regexp_extract(text, self.finished, 0)


SINGLE_LINE = RecordPatterns(
    r"(?:[^\r\n]++|\r(?!\n))++", r"\A(?:[^\n]*+\n)*+", spans_lines=False
)
# Quoted fields may contain line breaks and empty lines. An unclosed field ends with its line.
MULTILINE = RecordPatterns(
    rf"(?!\r?\n|\z){_LENIENT_FIELD}(?:,{_LENIENT_FIELD})*+",
    rf"\A(?:{_COMPLETE_FIELD}(?:,{_COMPLETE_FIELD})*+\n)*+",
    spans_lines=True,
)


def strip_byte_order_mark(text: Column) -> Column:
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


@reusable
def split_fields(line: Column | str) -> Column:
    """Split a record into unquoted fields, or return null if its quoting is malformed."""
    line = as_column(line)
    raw_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_RECORD), F.transform(raw_fields, _unquote)
    )


def first_field(line: Column) -> Column:
    """Return the raw first field of a well-formed record, including any quotes."""
    quoted = F.regexp_extract(line, rf"\A{_QUOTED_FIELD}", 0)
    return F.when(line.startswith('"'), quoted).otherwise(
        F.substring_index(line, ",", 1)
    )


def field_at(fields: Column | str, position: Column) -> Column:
    """Return the field at a 1-based position, or null if it is empty or out of range."""
    return F.nullif(F.get(fields, (position - 1).cast("int")), F.lit(""))


def quote(text: Column) -> Column:
    """Format text as a CSV field, quoting only when needed. Null becomes an empty string."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(_NEEDS_QUOTES), quoted).otherwise(
        F.coalesce(text, F.lit(""))
    )


def join_fields(fields: Column) -> Column:
    """Join a string array into a record. A single empty field is quoted to avoid a blank line."""
    return (
        F.when(fields == F.array(F.lit("")), F.lit('""'))
        .when(
            ~F.array_join(fields, "").rlike(_NEEDS_QUOTES),
            F.array_join(fields, ",", ""),
        )
        .otherwise(F.array_join(F.transform(fields, quote), ","))
    )


def quote_header_name(name: str) -> str:
    """Apply the same quoting as ``quote`` to a literal header name."""
    return (
        '"' + name.replace('"', '""') + '"' if re.search(_NEEDS_QUOTES, name) else name
    )


@reusable
def typed_text(column: str, kind: DataType) -> Column:
    """Format a column as a string: timestamps in UTC, numbers in plain notation, null as empty."""
    value = F.col(f"`{column.replace('`', '``')}`")
    if isinstance(kind, TimestampType):
        return F.coalesce(time_text(value), F.lit(""))
    if isinstance(kind, DecimalType) and kind.scale > 0:
        return F.coalesce(format_decimal(value), F.lit(""))
    if isinstance(kind, DoubleType):
        return F.coalesce(
            format_decimal(value.try_cast(MONEY_TYPE)), value.cast("string"), F.lit("")
        )
    return F.coalesce(value.cast("string"), F.lit(""))


@reusable
def typed_field(column: str, kind: DataType) -> Column:
    """Format a column as a CSV field via ``typed_text``. Timestamps and numbers need no quoting."""
    text = typed_text(column, kind)
    return text if isinstance(kind, TimestampType | NumericType) else quote(text)
