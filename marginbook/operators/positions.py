"""Running positions per account and pair, split into blocks that end when the position is flat.

Fills are always ordered by ``fill_id``, because their timestamps can be equal or out of order.
Positions depend on the full history, so apply date filters only after computing them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.functions.columns import reusable
from marginbook.functions.money import (
    MONEY_TYPE,
    POSITION_TYPE,
    QUANTITY_TYPE,
    WideDecimal,
    is_too_high,
    negate,
    round_half_even,
    sum_or_zero,
)
from marginbook.operators.fills import (
    BUY,
    QUOTE_CURRENCY,
    base_asset,
    side_name,
    get_valid_trades,
    with_ledger_values,
)
from marginbook.operators.hot_keys import HotKeys, detect_hot_accounts
from marginbook.operators.ordered import (
    Count,
    First,
    Fold,
    Max,
    Last,
    Min,
    OrderedGroups,
    Total,
)
from marginbook.session import locked_cached_property

POSITION_KEYS = ("account_id", "pair")
BLOCK_KEYS = (*POSITION_KEYS, "block_no")
TRADE_COLUMNS = (*POSITION_KEYS, "fill_id", "filled_at", "amount", "price", "fee")

_AUDIT_VALUES = (
    "fill_id",
    "ledger_date",
    "side",
    "amount",
    "price",
    "total",
    "fee_amount",
    "fee_currency",
    "running_sum",
)
AUDIT_COLUMNS = (*POSITION_KEYS, "row_no", *_AUDIT_VALUES, "block_no")


@reusable
def is_flat() -> Column:
    return F.col("running_sum") == 0


def previous_position() -> Column:
    """Return the previous trade's ``running_sum`` (0 for the first), using ``net_position``."""
    return round_half_even(F.col("net_position") - F.col("amount"), POSITION_TYPE)


def borrowed_currency(is_long: Column) -> Column:
    return F.when(is_long, QUOTE_CURRENCY).otherwise(base_asset("pair"))


def with_trade_values(trades: DataFrame) -> DataFrame:
    """Add the derived columns of valid trades, so that only ``TRADE_COLUMNS`` need be shuffled."""
    return with_ledger_values(trades).withColumn("side", side_name(F.col("amount") > 0))


def add_running_position(trades: OrderedGroups) -> OrderedGroups:
    """Add a 1-based ``fill_no`` and the running position after each trade.

    ``net_position`` is the exact cumulative sum of ``amount``. ``running_sum`` is the same value
    rounded to 8 decimal places to ignore dust.
    """
    with_totals = trades.running(fill_no=Count(), net_position=Total("amount"))
    return with_totals.with_columns(
        running_sum=round_half_even("net_position", POSITION_TYPE)
    )


def assign_block_numbers(
    running_positions: OrderedGroups, **extra_folds: Fold
) -> OrderedGroups:
    """Add ``block_no``, computing any ``extra_folds`` over the preceding trades in the same pass.

    ``block_no`` counts the preceding fills that left the position flat, so a position that reverses
    without closing at zero stays in the same block.
    """
    return running_positions.preceding(block_no=Count(is_flat()), **extra_folds)


def add_running_cash(
    walked: OrderedGroups, spent: WideDecimal | None = None
) -> OrderedGroups:
    """Group by block and add ``cash``, the block's cumulative net spend excluding fees.

    The sum is exact at any magnitude, and null only on trades where it overflows the money type.
    """
    return walked.within("block_no").running_money(
        cash=spent or WideDecimal.of("total")
    )


def peak_cash(condition: Column | None = None) -> Column:
    """Return the maximum ``cash`` among matching rows, or null if it overflows the money type."""
    condition = F.lit(True) if condition is None else condition
    return F.when(
        ~F.bool_or(condition & is_too_high("cash")),
        F.max(F.when(condition, F.col("cash"))),
    )


def summarize_blocks(walked: DataFrame, *extra: Column) -> DataFrame:
    """Aggregate the output of ``add_running_cash`` to one row per block.

    Each row includes the implied loan and any ``extra`` aggregates. A block opened by a buy borrows
    its peak net spend in USDC, excluding fees. A block opened by a sell borrows its largest short
    position in the asset. ``exposure`` is the net amount spent or sold as of the block's last fill,
    and ``spent`` is its ``cash`` at that point as a ``WideDecimal``.
    """
    blocks = walked.groupBy(*BLOCK_KEYS).agg(*_block_aggregates(), *extra)
    return blocks.select(
        *(name for name in blocks.columns if name[0] != "_"), *_block_derived_columns()
    )


@reusable
def _block_aggregates() -> tuple[Column, ...]:
    def first(value: Column | str) -> Column:
        return F.min_by(value, "fill_id")

    def last(value: Column | str) -> Column:
        return F.max_by(value, "fill_id")

    is_buy = F.col("side") == BUY
    cash = WideDecimal.named("cash")
    return (
        F.min("fill_id").alias("first_fill_id"),
        F.max("fill_id").alias("last_fill_id"),
        F.count("*").alias("fill_count"),
        first("ledger_date").alias("start_ts"),
        last("ledger_date").alias("end_ts"),
        last("net_position").cast(QUANTITY_TYPE).alias("net_position"),
        sum_or_zero(F.when(is_buy, F.col("total"))).alias("cost"),
        sum_or_zero(F.when(~is_buy, negate("total"))).alias("proceeds"),
        sum_or_zero("fee").alias("fees"),
        first(is_buy).alias("_is_long"),
        peak_cash().alias("_peak_cash"),
        last("cash").alias("_last_cash"),
        *WideDecimal(last(cash.whole), last(cash.rest)).columns("spent"),
        first(F.col("net_position") - F.col("amount")).alias("_position_before"),
        F.min("net_position").alias("_lowest_position"),
        F.sum("amount").cast(MONEY_TYPE).alias("_units"),
    )


@reusable
def _block_derived_columns() -> tuple[Column, ...]:
    is_long = F.col("_is_long")
    end_position = round_half_even("net_position", POSITION_TYPE)
    units_borrowed = (F.col("_position_before") - F.col("_lowest_position")).cast(
        MONEY_TYPE
    )
    return (
        side_name(is_long).alias("open_side"),
        end_position.alias("end_position"),
        (end_position != 0).alias("is_open"),
        borrowed_currency(is_long).alias("currency"),
        F.when(is_long, F.col("_peak_cash"))
        .otherwise(units_borrowed)
        .alias("principal"),
        F.when(is_long, F.col("_last_cash"))
        .otherwise(F.col("_units"))
        .alias("exposure"),
    )


class Positions:
    """Positions computed from raw fills, after dropping invalid and duplicate fills.

    With ``walk_once``, ``walk`` is computed on first use and persisted for all downstream results.
    ``observed``, if given, must contain the same rows as ``fills`` and replaces it in the first pass.
    """

    def __init__(
        self,
        fills: DataFrame,
        hot: HotKeys | None = None,
        *,
        walk_once: bool = False,
        observed: DataFrame | None = None,
    ):
        self.fills = fills
        self._observed = fills if observed is None else observed
        self.walk_once = walk_once
        self.hot = detect_hot_accounts(fills) if hot is None else hot

    @locked_cached_property
    def trades(self) -> OrderedGroups:
        """Deduplicated trades with their ledger values, ordered within each position."""
        trades, observed = (
            get_valid_trades(fills).select(*TRADE_COLUMNS)
            for fills in (self.fills, self._observed)
        )
        groups = OrderedGroups.of_distinct(
            trades, POSITION_KEYS, "fill_id", self.hot, observed
        )
        return groups.map(with_trade_values)

    @locked_cached_property
    def sums(self) -> OrderedGroups:
        """Trades with the columns added by ``add_running_position``."""
        return add_running_position(self.trades)

    @locked_cached_property
    def walk(self) -> OrderedGroups:
        """Trades with their running position and ``block_no``."""
        block_trades = assign_block_numbers(self.sums)
        if not self.walk_once:
            return block_trades
        derived_cols = ("ledger_date", "total", "fee_amount", "fee_currency", "side")
        return (
            block_trades.map(lambda df: df.drop(*derived_cols))
            .held()
            .map(with_trade_values)
        )

    @locked_cached_property
    def by_block(self) -> OrderedGroups:
        """Trades from ``walk``, grouped by block and with their running ``cash``."""
        return add_running_cash(self.walk)

    @locked_cached_property
    def blocks(self) -> DataFrame:
        """One row per block, as returned by ``summarize_blocks``."""
        return self.by_block.map(summarize_blocks).rows


def running_position(positions: Positions) -> DataFrame:
    """Return each fill with its running position and block number."""
    return positions.walk.rows.select(
        *POSITION_KEYS, "fill_id", "ledger_date", "amount", "running_sum", "block_no"
    )


def position_blocks(positions: Positions) -> DataFrame:
    """Return each block with its first and last fill, and whether it is still open."""
    return positions.blocks.select(
        *BLOCK_KEYS,
        "first_fill_id",
        "last_fill_id",
        "fill_count",
        "open_side",
        "start_ts",
        "end_ts",
        "end_position",
        "is_open",
    )


def build_audit_rows(positions: Positions) -> OrderedGroups:
    """Build the rows for ``build_position_audit``, grouped by position and ordered by ``row_no``."""
    separator_offset = F.col("_separators")
    row_offsets = F.when(is_flat(), F.array(F.lit(0), F.lit(1))).otherwise(
        F.array(F.lit(0))
    )
    return (
        positions.walk.with_columns(_separators=F.explode(row_offsets))
        .with_columns(
            row_no=F.col("fill_no") - 1 + F.col("block_no") + separator_offset,
            block_no=F.col("block_no") + separator_offset,
            **{
                name: F.when(separator_offset == 0, F.col(name))
                for name in _AUDIT_VALUES
            },
        )
        .ordered_by("row_no")
    )


def build_position_audit(positions: Positions) -> DataFrame:
    """List each position's numbered fills, with a blank separator row after every closed block.

    The table is intended for manual review. A separator row has the next block's ``block_no``.
    """
    return build_audit_rows(positions).rows.select(*AUDIT_COLUMNS)


def enrich_trades_with_blocks(positions: Positions) -> DataFrame:
    """Enrich each trade with its block's start, end, opening side and running ``exposure``.

    ``sets_principal`` flags the first trade in each block to reach the peak exposure.
    """
    is_long = F.col("is_long")
    net_units = (F.col("net_position") - F.col("units_before")).cast(MONEY_TYPE)
    peak_fill_id = F.when(is_long, F.col("most_spent.fill_id")).otherwise(
        F.col("most_sold.fill_id")
    )
    earliest_fill_tiebreaker = F.bitwise_not("fill_id").alias("early")
    block_trades = positions.by_block.overall(
        first_fill_id=First("fill_id"),
        start_ts=First("ledger_date"),
        end_ts=Last("ledger_date"),
        is_long=First(F.col("amount") > 0),
        units_before=First(F.col("net_position") - F.col("amount")),
        most_spent=Max(
            F.struct(is_too_high("cash"), "cash", earliest_fill_tiebreaker, "fill_id")
        ),
        most_sold=Min(F.struct("net_position", "fill_id")),
    )
    return block_trades.with_columns(
        open_side=side_name(is_long),
        currency=borrowed_currency(is_long),
        exposure=F.when(is_long, F.col("cash")).otherwise(net_units),
        sets_principal=peak_fill_id == F.col("fill_id"),
    ).rows


def compute_block_exposure(positions: Positions) -> DataFrame:
    """Return the running exposure within each block, flagging the fill that sets the principal."""
    columns = ("fill_id", "open_side", "exposure", "sets_principal")
    return enrich_trades_with_blocks(positions).select(*BLOCK_KEYS, *columns)
