"""Snapshot position state and resume from it without reprocessing earlier fills."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marginbook.functions.money import WideDecimal, is_too_high
from marginbook.functions.times import is_before
from marginbook.operators.fills import SELL, get_valid_trades
from marginbook.operators.hot_keys import HotKeys
from marginbook.operators.loans import LOAN_COLUMNS, is_opened_on_side
from marginbook.operators.ordered import Max, OrderedGroups, Total
from marginbook.operators.positions import (
    POSITION_KEYS,
    TRADE_COLUMNS,
    Positions,
    assign_block_numbers,
    add_running_cash,
    add_running_position,
    summarize_blocks,
    with_trade_values,
)

# The amount a block has spent, as a WideDecimal. It stays exact even when exposure is null.
SPENT_COLUMNS = ("spent_whole", "spent_rest")
# The loan columns, plus the state needed to resume from the loan's last fill.
INCREMENTAL_LOAN_COLUMNS = (
    *LOAN_COLUMNS,
    "first_fill_id",
    "last_fill_id",
    "open_side",
    "net_position",
    "exposure",
    *SPENT_COLUMNS,
)

# The widest decimal type whose running sums, and their differences, keep a scale of 10.
_STATE_AMOUNT_TYPE = DecimalType(26, 10)


def snapshot_position_state(positions: Positions, cutoff_date: date) -> DataFrame:
    """Return each position's state as of its last fill dated before the cutoff.

    The state covers every fill up to that ``fill_id``, regardless of its date.
    """
    cutoff_fill_id = Max(
        F.when(is_before("ledger_date", cutoff_date), F.col("fill_id"))
    )
    snapshot_fills = positions.walk.overall(cut_fill_id=cutoff_fill_id).where(
        F.col("fill_id") <= F.col("cut_fill_id")
    )
    is_last = F.bool_or(F.col("fill_id") == F.col("cut_fill_id")).alias("is_last")
    blocks = (
        add_running_cash(snapshot_fills)
        .map(lambda df: summarize_blocks(df, is_last))
        .rows
    )
    return get_block_end_state(blocks.where("is_last"))


def get_block_end_state(blocks: DataFrame) -> DataFrame:
    """Return the position state at each block's last fill. Block details are null if it is closed."""
    is_open = F.col("is_open")
    open_block_columns = {
        "open_side": "open_side",
        "start_ts": "start_ts",
        "exposure": "exposure",
        "principal_so_far": "principal",
    } | {name: name for name in ("first_fill_id", *SPENT_COLUMNS)}
    return blocks.select(
        *POSITION_KEYS,
        "last_fill_id",
        F.col("end_ts").alias("last_fill_at"),
        "net_position",
        (F.col("block_no") + (~is_open).cast("long")).alias("closed_blocks"),
        *(
            F.when(is_open, F.col(column)).alias(name)
            for name, column in open_block_columns.items()
        ),
    )


def compute_incremental_loans(
    state: DataFrame, fills: DataFrame, hot_keys: HotKeys, *, new_positions: bool = True
) -> DataFrame:
    """Return the loans that are open in ``state`` or start after it, matching a full recompute.

    Fills already covered by the state are ignored, so the input may include or omit them. A
    position starts flat if its state has no ``last_fill_id`` or, with ``new_positions``, if it has
    no state row.
    """
    high_water_marks = state.select(*POSITION_KEYS, "last_fill_id")
    trades = get_valid_trades(fills).select(*TRADE_COLUMNS)
    new_trades = (
        hot_keys.attach(
            trades,
            high_water_marks,
            POSITION_KEYS,
            "left" if new_positions else "inner",
        )
        .where(
            F.col("last_fill_id").isNull() | (F.col("fill_id") > F.col("last_fill_id"))
        )
        .drop("last_fill_id")
    )
    all_trades = with_trade_values(new_trades).unionByName(
        _state_to_opening_trades(state), allowMissingColumns=True
    )
    carried_quantity = F.when(
        F.col("side") == SELL, F.col("carried.exposure").cast(_STATE_AMOUNT_TYPE)
    )
    running_positions = add_running_position(
        OrderedGroups.of_distinct(all_trades, POSITION_KEYS, "fill_id", hot_keys)
    )
    block_trades = assign_block_numbers(
        running_positions, blocks_before=Total("carried.block_no")
    ).with_columns(
        block_no=F.col("block_no")
        + F.coalesce("carried.block_no", "blocks_before", F.lit(0)),
        # The running position is computed, so a carried row now only needs its block's quantity.
        amount=F.coalesce(carried_quantity, "amount"),
    )
    carried_aggs = [
        F.max(f"carried.{name}").alias(f"carried_{name}")
        for name in ("is_closed", "first_fill_id", "start_ts", "principal_so_far")
    ]
    had_overflow = (
        ~F.col("carried.is_closed") & F.col("carried.principal_so_far").isNull()
    )
    has_overflow = F.bool_or(had_overflow.eqNullSafe(True) | is_too_high("cash")).alias(
        "too_high"
    )
    principal = F.greatest("carried_principal_so_far", "principal")
    return (
        add_running_cash(
            block_trades,
            WideDecimal.named("carried.spent").otherwise(WideDecimal.of("total")),
        )
        .map(lambda df: summarize_blocks(df, *carried_aggs, has_overflow))
        .rows.where(~F.col("carried_is_closed").eqNullSafe(True))
        .withColumns(
            {
                "first_fill_id": F.coalesce("carried_first_fill_id", "first_fill_id"),
                "start_ts": F.coalesce("carried_start_ts", "start_ts"),
                "principal": F.when(
                    is_opened_on_side(SELL) | ~F.col("too_high"), principal
                ),
            }
        )
        .select(*INCREMENTAL_LOAN_COLUMNS)
    )


def _state_to_opening_trades(state: DataFrame) -> DataFrame:
    """Convert each state row to one synthetic trade that represents all the fills it covers."""
    is_closed = F.col("open_side").isNull()
    return state.where(F.col("last_fill_id").isNotNull()).select(
        *POSITION_KEYS,
        F.col("last_fill_id").alias("fill_id"),
        F.col("last_fill_at").alias("ledger_date"),
        F.col("open_side").alias("side"),
        F.col("net_position").cast(_STATE_AMOUNT_TYPE).alias("amount"),
        F.struct(
            is_closed.alias("is_closed"),
            (F.col("closed_blocks") - is_closed.cast("long")).alias("block_no"),
            "first_fill_id",
            "start_ts",
            "exposure",
            "principal_so_far",
            *SPENT_COLUMNS,
        ).alias("carried"),
    )
