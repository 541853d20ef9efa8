"""Compute the running average entry price of each position."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginbook.functions.money import QUANTITY_TYPE, zero
from marginbook.operators.ordered import SEGMENT
from marginbook.operators.positions import (
    POSITION_KEYS,
    Positions,
    is_flat,
    previous_position,
)

_SEGMENT_KEYS = (*POSITION_KEYS, SEGMENT)
_STEP_COLUMNS = ("fill_id", "running_sum", "closed_quantity", "kept", "added")


def compute_average_cost_basis(positions: Positions) -> DataFrame:
    """Return the average price after each fill, and the quantity and cost basis that it closes.

    Increasing a position takes a weighted average with the fill price, reducing it leaves the
    average unchanged, and opening or reversing it resets the average. All three cases are steps
    of the linear recurrence ``average = kept * previous + added``.
    """
    prev_position = F.col("before")
    fill_size = F.abs("amount")
    price = F.col("price").cast("double")
    resets_average = F.signum(prev_position) != F.signum("running_sum")
    is_reducing = F.signum(prev_position) * F.signum("amount") < 0
    held_qty = F.abs(prev_position).cast("double")
    fill_qty = fill_size.cast("double")
    steps = positions.sums.with_columns(before=previous_position()).with_columns(
        kept=F.when(resets_average, 0.0)
        .when(is_reducing, 1.0)
        .otherwise(held_qty / (held_qty + fill_qty)),
        added=F.when(resets_average, price)
        .when(is_reducing, 0.0)
        .otherwise(price * fill_qty / (held_qty + fill_qty)),
        closed_quantity=F.when(
            is_reducing, F.least(F.abs(prev_position).cast(QUANTITY_TYPE), fill_size)
        ).otherwise(zero(QUANTITY_TYPE)),
    )
    solved = _solve_recurrence(
        steps.whole.select(*POSITION_KEYS, *_STEP_COLUMNS), POSITION_KEYS, "fill_id"
    )
    if steps.split is not None:
        solved = solved.unionByName(_solve_recurrence_by_segment(steps.split))
    average_price = F.col("kept") * F.col("previous") + F.col("added")
    return solved.select(
        *POSITION_KEYS,
        "fill_id",
        "running_sum",
        F.when(~is_flat(), average_price).alias("average_price"),
        "closed_quantity",
        (F.col("closed_quantity").cast("double") * F.col("previous")).alias(
            "closed_basis"
        ),
    )


def _solve_recurrence_by_segment(steps: DataFrame) -> DataFrame:
    """Solve hot positions per segment, composing each segment's steps into one affine step."""
    local_results = _solve_recurrence(
        steps.select(*_SEGMENT_KEYS, *_STEP_COLUMNS), _SEGMENT_KEYS, "fill_id"
    )
    multiplier = F.col("kept")
    previous = F.col("previous")
    initial_weight = F.col("inherited")
    segment_steps = local_results.groupBy(*_SEGMENT_KEYS).agg(
        F.max_by(multiplier * initial_weight, "fill_id").alias("kept"),
        F.max_by(multiplier * previous + F.col("added"), "fill_id").alias("added"),
    )
    # Only positions spanning a segment boundary have an opening price: at most one row per segment.
    opening_prices = (
        _solve_recurrence(segment_steps, POSITION_KEYS, SEGMENT)
        .where(previous != 0)
        .select(*_SEGMENT_KEYS, previous.alias("opening"))
    )
    return (
        local_results.join(F.broadcast(opening_prices), list(_SEGMENT_KEYS), "left")
        .withColumn(
            "previous", previous + initial_weight * F.coalesce("opening", F.lit(0.0))
        )
        .drop(SEGMENT, "opening")
    )


def _solve_recurrence(
    steps: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Add the value of the recurrence before each step, as two columns.

    ``previous`` is that value assuming the group's initial value is 0, and ``inherited`` is the
    weight that a nonzero initial value would have in it.
    """
    is_first = F.row_number().over(Window.partitionBy(*keys).orderBy(order_col)) == 1
    sorted_steps = steps.withColumn("is_first", is_first).sortWithinPartitions(
        *keys, order_col
    )
    schema = sorted_steps.withColumns(
        {"previous": F.lit(0.0), "inherited": F.lit(0.0)}
    ).schema
    return sorted_steps.mapInArrow(_scan_recurrence_batches, schema).drop("is_first")


def _scan_recurrence_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    value, weight = 0.0, 1.0
    for batch in batches:
        columns = batch.select(["is_first", "kept", "added"]).columns
        column_values = (
            column.to_numpy(zero_copy_only=False).tolist() for column in columns
        )
        values, weights = [], []
        for is_first, multiplier, offset in zip(*column_values, strict=True):
            if is_first:
                value, weight = 0.0, 1.0
            values.append(value)
            weights.append(weight)
            value = multiplier * value + offset
            weight = multiplier * weight
        yield batch.append_column(
            "previous", pa.array(values, pa.float64())
        ).append_column("inherited", pa.array(weights, pa.float64()))
