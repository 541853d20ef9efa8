"""Filter finished ledgers and audit tables to a reporting period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from marginbook.functions.columns import evaluate_once
from marginbook.functions.times import Period, read_time
from marginbook.operators.fills import deduplicate_fills, normalize_trades
from marginbook.operators.ledgers import TRADES_LEDGER_COLUMNS
from marginbook.operators.ordered import Max, Last, Min, OrderedGroups
from marginbook.operators.positions import AUDIT_COLUMNS, Positions, build_audit_rows

# Placeholder for the tax tool's own date header, used by ledgers without a "Date" column.
LEDGER_DATE = "Ledger Date"


def in_period_or_undated(time_column: str, period: Period) -> Column:
    return F.col(time_column).isNull() | period.contains(time_column)


def slice_ledger_by_date(
    ledger: DataFrame, period: Period, date_header: str = LEDGER_DATE
) -> DataFrame:
    """Return the ledger rows that fall within the period or have no parseable date.

    Uses the ``Date`` column if present, otherwise the swap or ledger date. Rows are filtered
    independently, so a slice can contain a loan without its repayment.
    """
    candidates = ("Date", "swap_date", date_header, "ledger_date")
    date_column = next((name for name in candidates if name in ledger.columns), None)
    if date_column is None:
        raise ValueError(
            f"cannot slice a table without a date column: {', '.join(candidates)}"
        )
    data_type = ledger.schema[date_column].dataType
    if isinstance(data_type, TimestampType):
        return ledger.where(in_period_or_undated(date_column, period))
    if isinstance(data_type, StringType):
        parsed_df = ledger.withColumn("_time", evaluate_once(read_time(date_column)))
        return parsed_df.where(in_period_or_undated("_time", period)).drop("_time")
    day = F.col(date_column).cast("date")
    return ledger.where(
        day.isNull() | day.between(F.lit(period.start), F.lit(period.end))
    )


def flag_rows_to_keep(
    groups: OrderedGroups,
    block_column: str,
    row_column: str,
    is_blank: Column,
    *,
    blocks_ascend: bool = False,
) -> OrderedGroups:
    """Add an ``is_kept`` flag for trimming orphaned separators from date-sliced audit tables.

    Separator rows have no date, so they all pass a date filter. A block with two or more rows
    contains data: the range from the lowest to the highest such block is kept, except for a blank
    first row. Block 0 has no separator, so it is dropped if it has only one fill.

    The groups must be ordered by block. Set ``blocks_ascend`` if block numbers increase with row
    numbers; the range then starts at its lowest block, which saves a pass.
    """
    block_no = F.col(block_column)
    previous = F.col("_previous")
    previous_in_block = F.when(block_no == previous[block_column], previous)
    in_range = block_no.between(
        F.col("_lowest")[block_column], F.col("_highest")[block_column]
    ).eqNullSafe(True)
    with_bounds = groups.preceding(_previous=Last(F.struct(block_column, row_column)))
    with_bounds = with_bounds.overall(
        _lowest=Min(previous_in_block), _highest=Max(previous_in_block)
    )
    if blocks_ascend:
        with_bounds = with_bounds.with_columns(_first_row=F.col("_lowest")[row_column])
    else:
        with_bounds = with_bounds.overall(
            _first_row=Min(F.when(in_range, F.col(row_column)))
        )
    return with_bounds.with_columns(
        is_kept=in_range & ~(is_blank & (F.col(row_column) == F.col("_first_row")))
    )


def slice_trades_ledger(fills: DataFrame, period: Period) -> DataFrame:
    """Return the trades ledger for a period, filtering before the deduplication shuffle."""
    in_period = normalize_trades(fills).where(in_period_or_undated("filled_at", period))
    return deduplicate_fills(in_period).select(*TRADES_LEDGER_COLUMNS)


def slice_position_audit(positions: Positions, period: Period) -> DataFrame:
    """Filter the audit table to a period. Blocks that cross a period boundary are truncated."""
    in_period = build_audit_rows(positions).where(
        in_period_or_undated("ledger_date", period)
    )
    is_separator = F.col("fill_id").isNull()
    flagged = flag_rows_to_keep(
        in_period, "block_no", "row_no", is_separator, blocks_ascend=True
    )
    return flagged.rows.where("is_kept").select(*AUDIT_COLUMNS)
