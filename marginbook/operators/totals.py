"""Attach group aggregates to every row, using salting to avoid skew on large groups."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginbook.session import task_slots

Aggregate = Callable[[Column | str], Column]


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    having: Column | None = None,
    **aggregates: tuple[Aggregate, Column | str],
) -> DataFrame:
    """Add per-group sums, minima or maxima to each row, regardless of group size.

    Rows are salted by a hash of ``salt_columns`` and stay distributed; only one partial aggregate
    per salt is shuffled to the group's task and joined back. Keys must not be null. Groups whose
    aggregates do not satisfy ``having`` are dropped.
    """
    salt = F.pmod(F.xxhash64(*salt_columns), F.lit(task_slots(rows.sparkSession))).cast(
        "int"
    )
    salted_df = rows.withColumn("_salt", salt)
    group_window = Window.partitionBy(*keys)
    aggregated_df = (
        salted_df.groupBy(*keys, "_salt")
        .agg(
            *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
        )
        .withColumns(
            {
                name: agg_fn(name).over(group_window)
                for name, (agg_fn, _) in aggregates.items()
            }
        )
    )
    if having is not None:
        aggregated_df = aggregated_df.where(having)
    return salted_df.join(aggregated_df, [*keys, "_salt"]).drop("_salt")
