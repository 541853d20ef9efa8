"""Highest in, first out (HIFO): match each closing fill to the open lots that minimize the gain.

The best lot depends on all earlier matches, so each *book* (a group of fills that can be matched
independently) is processed sequentially with a heap. A regular position is a single book. A hot
account's position is split into smaller books that produce the same matches:

* by time, at each point where no lot is open;
* by price, if a book is still too large. The share of a closing fill allocated to each price band
  can be computed from running sums alone, after which the bands are independent.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginbook.functions.money import SIZE_TYPE
from marginbook.operators.hot_keys import HotKeys
from marginbook.operators.lots import lot_fill_struct, compute_lot_gains
from marginbook.operators.ordered import Count, Min, OrderedGroups, Total
from marginbook.operators.positions import POSITION_KEYS, Positions
from marginbook.storage.scratch import materialize

_BOOK_KEYS = (*POSITION_KEYS, "book")
_FILL_COLUMNS = (*POSITION_KEYS, "fill_id", "ledger_date", "price")
_NUM_PRICE_BANDS = 8
_PIVOT_CANDIDATES = 16 * _NUM_PRICE_BANDS


def compute_hifo_gains(positions: Positions) -> DataFrame:
    """Compute realized gains per lot using HIFO matching.

    Sells close the highest-priced long lots first, and buys close the lowest-priced short lots
    first. Ties go to the oldest lot.
    """
    matches = [_match_books(positions.trades.whole, POSITION_KEYS)]
    if positions.hot:
        matches.extend(
            _match_large_books(_split_at_zero_crossings(positions.sums), positions.hot)
        )
    is_closing_buy = F.col("amount") > 0
    side_columns = {
        "buy": F.when(is_closing_buy, lot_fill_struct()).otherwise(F.col("lot")),
        "sell": F.when(is_closing_buy, F.col("lot")).otherwise(lot_fill_struct()),
    }
    return compute_lot_gains(
        reduce(DataFrame.unionByName, matches).withColumns(side_columns)
    )


def _match_books(fills: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Return one row per closing fill and matched ``lot``, with the matched ``quantity``."""
    is_book_start = (
        F.row_number().over(Window.partitionBy(*keys).orderBy("fill_id")) == 1
    )
    sorted_fills = (
        fills.withColumn("starts_book", is_book_start)
        .sortWithinPartitions(*keys, "fill_id")
        .select(*_FILL_COLUMNS, "amount", "starts_book")
    )
    output_template = sorted_fills.select(
        "*", lot_fill_struct().alias("lot"), F.col("amount").alias("quantity")
    )
    return sorted_fills.mapInArrow(
        _match_lot_batches, output_template.schema.toNullable()
    ).drop("starts_book")


def _match_lot_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    open_lots, is_long = [], True
    for batch in batches:
        timestamps = batch.column("ledger_date").cast(pa.int64())
        columns = (
            *batch.select(["starts_book", "fill_id", "price", "amount"]).columns,
            timestamps,
        )
        fills = zip(*(column.to_pylist() for column in columns), strict=True)
        row_indices, lots, quantities = [], [], []
        for row_index, (is_book_start, fill_id, price, amount, timestamp) in enumerate(
            fills
        ):
            if is_book_start:
                open_lots = []
            is_buy, remaining = amount > 0, abs(amount)
            while remaining and open_lots and is_buy != is_long:
                top_entry = open_lots[0]
                _, lot, lot_quantity = top_entry
                matched_quantity = min(remaining, lot_quantity)
                row_indices.append(row_index)
                lots.append(lot)
                quantities.append(matched_quantity)
                remaining -= matched_quantity
                top_entry[-1] = lot_quantity - matched_quantity
                if matched_quantity == lot_quantity:
                    heapq.heappop(open_lots)
            if remaining:
                is_long = is_buy
                priority = -price if is_buy else price
                heapq.heappush(
                    open_lots, [priority, (fill_id, timestamp, price), remaining]
                )
        lot_type = pa.struct(batch.select(["fill_id", "ledger_date", "price"]).schema)
        yield (
            batch.take(pa.array(row_indices, pa.int64()))
            .append_column("lot", pa.array(lots, lot_type))
            .append_column(
                "quantity", pa.array(quantities, batch.column("amount").type)
            )
        )


def _match_large_books(
    portions: DataFrame, hot_positions: HotKeys
) -> Iterator[DataFrame]:
    """Yield matches, splitting books by price until each fits in one task or has a single lot."""
    while True:
        portions = materialize(portions, "books")
        hot = HotKeys.find(portions, *_BOOK_KEYS, threshold=hot_positions.threshold)
        small_books = portions.where(~hot.matches).repartition(
            hot_positions.segments, *_BOOK_KEYS
        )
        yield _match_books(small_books, _BOOK_KEYS)
        if not hot:
            return
        large_books = portions.where(hot.matches)
        # Safe to broadcast: each hot book has one small row of pivots, and the hot key count is capped.
        large_books = large_books.join(
            F.broadcast(materialize(_select_pivots(large_books), "pivots")),
            list(_BOOK_KEYS),
        )
        has_one_lot = F.size("pivots") == 1
        yield large_books.where(has_one_lot & ~F.col("opens")).select(
            *_FILL_COLUMNS,
            "amount",
            F.col("pivots")[0]["lot"].alias("lot"),
            F.abs("amount").alias("quantity"),
        )
        portions = _split_by_price_band(large_books.where(~has_one_lot), hot)


def _fill_portion(book: Column, amount: Column, is_opening: Column) -> Column:
    """Build a struct for the portion of a fill in one book, which either opens or closes lots."""
    return F.struct(
        book.cast("string").alias("book"),
        amount.cast(SIZE_TYPE).alias("amount"),
        is_opening.alias("opens"),
    )


def _split_at_zero_crossings(running_positions: OrderedGroups) -> DataFrame:
    """Start a new book whenever the unrounded net position leaves or crosses zero."""
    position_after = F.col("net_position")
    book_no = F.col("book_no")
    position_before = position_after - F.col("amount")
    is_book_start = (position_after != 0) & (
        F.signum(position_before) != F.signum(position_after)
    )
    portions = F.when(
        is_book_start & (position_before != 0),
        F.array(
            _fill_portion(book_no - 1, -position_before, F.lit(False)),
            _fill_portion(book_no, position_after, F.lit(True)),
        ),
    ).otherwise(
        F.array(
            _fill_portion(
                book_no, F.col("amount"), F.abs(position_after) > F.abs(position_before)
            )
        )
    )
    numbered = running_positions.running(book_no=Count(is_book_start))
    return numbered.split.select(*_FILL_COLUMNS, F.inline(portions))


def _lot_sort_key() -> Column:
    """Return a sort key that orders the lots of a book by matching priority."""
    priority = F.when(F.col("amount") > 0, -F.col("price")).otherwise(F.col("price"))
    return F.struct(priority.alias("worth"), lot_fill_struct().alias("lot"))


def _select_pivots(books: DataFrame) -> DataFrame:
    """Sample the sort keys of up to ``_NUM_PRICE_BANDS`` evenly spaced lots per book.

    A book gets a single pivot only if it has a single lot.
    """
    sample_window = Window.partitionBy(*_BOOK_KEYS).orderBy(
        F.xxhash64("book", "fill_id"), "fill_id"
    )
    stride = F.ceil(F.size("candidates") / _NUM_PRICE_BANDS)
    return (
        books.where("opens")
        .withColumn("draw", F.row_number().over(sample_window))
        .where(F.col("draw") <= _PIVOT_CANDIDATES)
        .groupBy(*_BOOK_KEYS)
        .agg(F.sort_array(F.collect_list(_lot_sort_key())).alias("candidates"))
        .select(
            *_BOOK_KEYS,
            F.filter("candidates", lambda _, i: i % stride == 0).alias("pivots"),
        )
    )


def _split_by_price_band(books: DataFrame, hot: HotKeys) -> DataFrame:
    """Assign each lot to a price band and allocate each closing fill across the bands.

    For each band boundary, track the quantity opened in the higher-priority bands minus the total
    quantity closed. Whenever that running sum reaches a new minimum below zero, those bands are
    exhausted and the remainder overflows to the lower-priority bands.
    """
    is_opening = F.col("opens")
    size = F.abs("amount")
    band = F.col("band")
    pivot_rank = F.size(F.filter("pivots", lambda pivot: pivot <= _lot_sort_key()))
    banded = books.withColumn("band", F.greatest(pivot_rank - 1, F.lit(0))).drop(
        "pivots"
    )
    boundaries = range(_NUM_PRICE_BANDS - 1)

    def inventory_delta(boundary: int) -> Column:
        return F.when(~is_opening, -size).when(band <= boundary, size).otherwise(0)

    def overflow_quantity(boundary: int) -> Column:
        shortfall = F.least(f"low_{boundary}", F.lit(0)) - F.col(f"stock_{boundary}")
        return F.greatest(shortfall, F.lit(0))

    running_inventory = (
        OrderedGroups.of(banded, _BOOK_KEYS, ["fill_id"], hot)
        .running(
            **{
                f"stock_{boundary}": Total(inventory_delta(boundary))
                for boundary in boundaries
            }
        )
        .preceding(
            **{f"low_{boundary}": Min(f"stock_{boundary}") for boundary in boundaries}
        )
    )
    portions = []
    for band_index, (incoming, outgoing) in enumerate(
        pairwise([size, *map(overflow_quantity, boundaries), F.lit(0)])
    ):
        allocated = F.when(~is_opening, incoming - outgoing).when(
            band == band_index, size
        )
        amount = F.when(F.col("amount") > 0, allocated).otherwise(-allocated)
        portions.append(
            _fill_portion(F.concat("book", F.lit(f"/{band_index}")), amount, is_opening)
        )
    return running_inventory.split.select(
        *_FILL_COLUMNS, F.inline(F.array(*portions))
    ).where("amount != 0")
